"""Documents that hold passages of a benchmark's test questions and answers.

Every window of 13 consecutive words of a test item, or the whole item if it is
shorter, is a pattern of one Aho-Corasick automaton. The automaton reads each
normalised text once, however many items there are, and the hits are mapped back
to character offsets of the original text.

Words are letters A to Z (folded to lower case), digits and all characters beyond
ASCII; everything else separates. Null and empty texts have no words and no hits.
Items without text have no windows; an item without an id is written as ``null``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.arrays import add_fields, chunks
from martlake.session import materialize

WINDOW = 13
MOST_ITEM_BYTES = 512 << 10  # an automaton takes some 330 bytes for each byte of its items

FIELDS = ["n_words", "n_hit", "items", "hits"]
RESULT_SCHEMA = "struct<n_words:bigint,n_hit:bigint,items:array<string>,hits:array<struct<start:int,end:int>>>"

_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(128)).lower() + bytes(range(128, 256)))
_INSIDE = np.frombuffer(_FOLD, np.uint8) != 32

RESULT = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                    ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def normalised_words(text: str) -> list[bytes]:
    return text.encode().translate(_FOLD).split()


def windows(text: str, size: int = WINDOW) -> list[bytes]:
    """Each run of ``size`` words, in single spaces; all words if they are fewer."""
    words = normalised_words(text)
    return [b" " + b" ".join(words[i:i + size]) + b" " for i in range(max(1, len(words) - size + 1))] if words else []


class Automaton:
    """Finds all windows of all items in one pass; bytes stand for characters of the same number."""

    def __init__(self, items: list[tuple[str, str]], size: int = WINDOW):
        owners = defaultdict(set)
        for item_id, text in items:
            for w in windows(text, size):
                owners[w].add(item_id)
        self.found = ahocorasick.Automaton()
        for w, ids in owners.items():
            self.found.add_word(w.decode("latin-1"), (len(w), tuple(ids)))
        if owners:
            self.found.make_automaton()

    def scan(self, text: bytes) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged stretches of the normalised text that windows cover, and the items they are from."""
        stretches, items = [], set()
        if len(self.found):
            for last, (length, ids) in self.found.iter(text.decode("latin-1")):
                start, end = last - length + 2, last - 1  # without the spaces around
                while stretches and start <= stretches[-1][1] + 1:
                    start, end = min(start, stretches[-1][0]), max(end, stretches[-1][1])
                    stretches.pop()
                stretches.append((start, end))
                items.update(ids)
        return stretches, items

    def match(self, text: str) -> dict:
        raw = text.encode()
        words = raw.translate(_FOLD).split()
        found = {"n_words": len(words), "n_hit": 0, "items": [], "hits": []}
        stretches, items = self.scan(b" " + b" ".join(words) + b" ") if words else ([], ())
        if stretches:
            inside = np.concatenate([[False], _INSIDE[np.frombuffer(raw, np.uint8)], [False]])
            edges = np.flatnonzero(inside[1:] != inside[:-1])
            lengths = np.array([len(w) + 1 for w in words])
            begins = np.cumsum(lengths) - lengths + 1
            for start, end in stretches:
                first, stop = np.searchsorted(begins, start), np.searchsorted(begins, end, side="right")
                found["n_hit"] += int(stop - first)
                a, b = int(edges[2 * first]), int(edges[2 * stop - 1])
                a = len(raw[:a].decode())
                found["hits"].append({"start": a, "end": a + len(raw[edges[2 * first]:b].decode())})
            found["items"] = sorted(items)
        return found


def read_items(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", most_bytes: int = MOST_ITEM_BYTES) -> Iterator[list[tuple[str, str]]]:
    """Ids and texts of a test set, in parts of about ``most_bytes`` at most, as workers hold all of a part. An item is never split."""
    rows = benchmark.where(F.col(text).isNotNull())
    size = rows.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = 1 if size <= most_bytes else -(-2 * size // most_bytes)
    for i in range(parts):
        part = rows.where(F.pmod(F.xxhash64(item_id, text), F.lit(parts)) == i) if parts > 1 else rows
        yield sorted((str(i) if i is not None else "null", t) for i, t in part.select(item_id, text).collect())


def unite(text: str, hits: list[dict], items: list[str]) -> dict:
    """What one automaton would have found, from the hits of several; words that more than one has hit count once."""
    united = []
    for h in sorted(hits, key=lambda h: h["start"]):
        if united and h["start"] < united[-1]["end"]:
            united[-1]["end"] = max(united[-1]["end"], h["end"])
        else:
            united.append(dict(h))
    return {"n_words": len(normalised_words(text)), "n_hit": sum(len(normalised_words(text[h["start"]:h["end"]])) for h in united),
            "items": sorted(set(items)), "hits": united}


def _match(df: DataFrame, items: list[tuple[str, str]], text: str, size: int) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(items)

    @F.arrow_udf(RESULT_SCHEMA)
    def match(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = Automaton(shared.value, size)
        for column in columns:
            yield pa.array([automaton.match(t or "") for part in chunks(column) for t in part.to_pylist()], RESULT)

    return add_fields(df, match(F.col(text)), FIELDS)


def find_contamination(df: DataFrame, benchmark: DataFrame, text: str = "text", size: int = WINDOW, most_bytes: int = MOST_ITEM_BYTES) -> DataFrame:
    """Adds ``n_words``, ``n_hit`` (words inside windows), ``items`` (ids found) and ``hits`` (offsets in the original).

    A benchmark of over ``most_bytes`` is searched for part by part, and the hits of each document are united.
    """
    parts = read_items(benchmark, most_bytes=most_bytes)
    first, second = next(parts), next(parts, None)
    if second is None:
        return _match(df, first, text, size)
    rows = df.select(F.struct("*").alias("row"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("at"))
    rows = materialize(rows, "numbered-texts")  # written, hence fixed
    found = None
    for items in chain([first, second], parts):
        some = materialize(_match(rows.select("at", "text"), items, "text", size).where("n_hit > 0").select("at", "items", "hits"), "benchmark-hits")
        found = some if found is None else found.unionByName(some)
    found = found.groupBy("at").agg(F.flatten(F.collect_list("items")).alias("items"), F.flatten(F.collect_list("hits")).alias("hits"))

    @F.arrow_udf(RESULT_SCHEMA)
    def united(texts: pa.Array, hits: pa.Array, items: pa.Array) -> pa.Array:
        return pa.array([unite(t or "", h or [], i or []) for t, h, i in zip(texts.to_pylist(), hits.to_pylist(), items.to_pylist())], RESULT)

    both = rows.join(found, "at", "left").select("row", united("text", "hits", "items").alias("_united"))
    return add_fields(both.select("row.*", "_united"), F.col("_united"), FIELDS).drop("_united")


def is_contaminated(least_share: int = 20) -> Column:
    """At least one word in ``least_share`` is inside a window."""
    return (F.col("n_hit") > 0) & (least_share * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(df: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    only = find_contamination(df.select(F.struct("*").alias("_row"), F.col(text).alias("_text")), benchmark, "_text")
    return only.where(~is_contaminated()).select("_row.*")


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items found, and the verdict."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
