"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

Strict kinds (e-mail and IP addresses, payment cards, international phone
numbers) are reported whenever form and checksum fit. Loose kinds (bank
accounts, national phone numbers, identity numbers) look like ordinary numbers,
so words nearby decide whether their score reaches the threshold. A secret is a value
that its own text calls a key, token or password and that looks random, or a key of a
well-known form.

A null or empty text has no spans. Offsets count characters; the end is exclusive.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.arrays import add_fields, chunks, quoted

THRESHOLD = 0.5
CONTEXT = 40

# Local part of an address, read backwards from its @; then the domain, read forwards.
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
# A value named as secret: the name, a separator, and a run without blanks.
SECRET = re.compile(r"(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credentials?|auth)[\"']?\s{0,3}(?:[:=]|is\b)\s{0,3}[\"']?([^\s\"'<>,;]{8,})")
KNOWN_KEY = re.compile(r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk[-_][A-Za-z0-9_-]{20,}|eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,})(?![A-Za-z0-9])")

# Lengths of bank account numbers by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24,
    "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28,
    "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25,
    "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29,
    "VA": 22, "VG": 24, "XK": 20,
}
LOCAL_PHONE = re.compile(r"(?<![0-9+.(-])(?:\([0-9]{2,5}\) ?|0)[0-9](?:[ /-]?[0-9]){5,11}(?![0-9])")
IDENTITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# Words that make a loose kind likelier when they stand nearby, lower case.
NEARBY = {
    "iban": ("iban", "account", "konto", "compte", "cuenta", "bank"),
    "local_phone": ("phone", "call", "tel", "mobile", "fax", "telefon", "handy", "téléphone", "teléfono"),
    "identity": ("ssn", "social security", "identity", "passport"),
}
BASE_SCORE = {"iban": 0.8, "local_phone": 0.2, "identity": 0.3}
NEARBY_SCORE = 0.4

STRICT = ("email", "ip", "card", "phone")
KINDS = (*STRICT, *NEARBY, "secret")
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Payment card checksum."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def mod97(iban: str) -> bool:
    """Bank account checksum: the number, its first four characters moved last, leaves 1."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: each @ takes all local characters before it that no earlier match holds."""
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            yield start, m.end()
            free = m.end()
        else:
            free = max(free, at + 1)
        at = text.find("@", free)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _ip(s: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in s.split("."))


def _card(s: str) -> bool:
    return 13 <= len(d := _digits(s)) <= 19 and luhn(d)


def _phone(s: str) -> bool:
    return 9 <= len(_digits(s)) <= 15


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers; the country says how long one is, so words behind it do no harm."""
    for m in IBAN.finditer(text):
        places = [i for i in range(m.start(), m.end()) if text[i] != " "]
        length = IBAN_LENGTHS.get(m[0][:2], 0)
        if length and len(places) >= length:
            end = places[length - 1] + 1
            if not text[end:end + 1].isalnum() and mod97(text[m.start():end].replace(" ", "")):
                yield m.start(), end


def looks_random(s: str) -> bool:
    """Whether a run of characters is no word: letters mixed with digits or symbols, and few characters repeated."""
    kinds = sum(any(map(test, s)) for test in (str.islower, str.isupper, str.isdigit, lambda c: not c.isalnum()))
    counts = Counter(s)
    bits = -sum(n / len(s) * log2(n / len(s)) for n in counts.values())
    return kinds >= 2 and any(map(str.isdigit, s)) and bits >= 2.5


def _secrets(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for a, b in sorted([m.span(1) for m in SECRET.finditer(text) if looks_random(m[1])] + [m.span() for m in KNOWN_KEY.finditer(text)]):
        if a >= free:
            yield a, b
            free = b


def _identity(s: str) -> bool:
    return s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00" and s[7:] != "0000"


def find_spans(text: str, threshold: float = THRESHOLD) -> list[Span]:
    """All spans of a text, by kind in the order of KINDS, then by start."""
    found = [Span("email", a, b, 1.0) for a, b in emails(text)] if "@" in text else []
    for kind, pattern, valid in (("ip", IP, _ip), ("card", CARD, _card), ("phone", PHONE, _phone)):
        found += [Span(kind, *m.span(), 1.0) for m in pattern.finditer(text) if valid(m[0])]
    taken = bytearray(len(text))
    for s in found:
        taken[s.start:s.end] = b"\1" * (s.end - s.start)
    loose = (("iban", _ibans(text)), ("local_phone", (m.span() for m in LOCAL_PHONE.finditer(text))),
             ("identity", (m.span() for m in IDENTITY.finditer(text) if _identity(m[0]))))
    for kind, spans in loose:
        for start, end in spans:
            if not any(taken[start:end]):
                near = text[max(0, start - CONTEXT):end + CONTEXT].lower()
                score = BASE_SCORE[kind] + NEARBY_SCORE * any(re.search(rf"\b{w}", near) for w in NEARBY[kind])
                if score >= threshold:
                    found.append(Span(kind, start, end, min(1.0, round(score, 3))))
    found += [Span("secret", a, b, 1.0) for a, b in _secrets(text)]
    return found


def redact(text: str, spans: list) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, free = [], 0
    for kind, start, end in sorted(((s["kind"], s["start"], s["end"]) for s in spans), key=lambda s: (s[1], -s[2])):
        if start >= free:
            out += [text[free:start], f"<{kind}>"]
        free = max(free, end)
    return "".join(out) + text[free:]


HAS_CANDIDATE = re.compile(r"@|[0-9]")


def _spans(column: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    return pa.array([[s._asdict() for s in find_spans(t)] if t and HAS_CANDIDATE.search(t) else []
                     for part in chunks(column) for t in part.to_pylist()], kind)


def _redacted(column: pa.Array) -> pa.Array:
    return pa.array([redact(t, [s._asdict() for s in find_spans(t)]) if t and HAS_CANDIDATE.search(t) else t
                     for part in chunks(column) for t in part.to_pylist()], pa.string())


def find_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``spans``: kind, start, end and score of each find; a column of that name is replaced."""
    return add_fields(df, F.struct(F.arrow_udf(_spans, SPANS)(F.col(text)).alias("spans")), ["spans"])


def redact_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with every find in ``text`` replaced by a mark of its kind."""
    return df.select(*[F.arrow_udf(_redacted, "string")(quoted(c)).alias(c) if c == text else quoted(c) for c in df.columns])


def _written(spans: Column, kinds: tuple[str, ...]) -> Column:
    """kind:start:end of the spans, comma-joined in the order of KINDS."""
    return F.concat_ws(",", F.transform(F.filter(spans, lambda s: s["kind"].isin(*kinds)),
                                        lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: counts of the strict kinds, a hash of their spans, and all spans as text."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    spans = F.col("spans")
    return find_personal_data(docs).select(
        "doc_id",
        *[_count(spans, k).alias(f"n_{k}") for k in STRICT],
        F.sha2(_written(spans, STRICT), 256).alias("base_sha256"),
        _written(spans, KINDS).alias("spans"),
    )
