"""How the tokens of two tokenizers cover the same bytes, and which pairs of them belong together in a corpus.

Both tokenizers cut a text into byte ranges. Where a token of each ends at the same
byte, a group ends; the tokens of a group are linked, each of the one side (A) with each
of the other (B). The count of a pair of ids is the number of documents that link it.

Counting works like an external sort. Each task turns a few texts into runs of sorted
records (pair, document), compressed, one for each radix of the A id. A heap merges the
runs of a radix A id by A id, which gives each pair's count and, as all pairs of an id
stand together, the highest one. The counts of a radix are bounded by the vocabularies.
They are then held against its runs, one after the other, and what each run's documents
gain from them flows back to the documents.

Texts repeat their words, and no token of either side reaches across a single space
between two other characters. Each distinct chunk between such spaces is therefore
encoded only once for many texts.

Null and empty texts have no tokens, nor do texts that one of the tokenizers does not
give back byte by byte, such as those with the character U+2581. Repeated rows are
documents of their own.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martlake.llm.arrays import chunks, quoted
from martlake.session import materialize

TEXT_BYTES = 4 << 20
TABLE_BYTES = 64 << 20
CHUNK_BYTES = 400  # of a short chunk with its ids and links in the table
BUNDLE = 256
RADIXES = 32
FAN_IN = 64

MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
CUT = re.compile(r" (?<=\S )(?=\S)")


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next one from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _pack(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(b"".join([np.array([len(arrays), *map(len, arrays)], np.int64).tobytes(), *(a.astype(np.int64).tobytes() for a in arrays)]), 1)


def _unpack(data: bytes) -> list[np.ndarray]:
    flat = np.frombuffer(zstandard.decompress(data), np.int64)
    n = int(flat[0])
    return np.split(flat[n + 1:], np.cumsum(flat[1:n]))


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of consecutive spans."""
    stops = np.cumsum(lengths)
    return np.repeat(starts - stops + lengths, lengths) + np.arange(stops[-1] if len(stops) else 0)


class Aligner:
    """Groups and links of the distinct chunks met so far; emptied when it has seen ``TABLE_BYTES`` of them."""

    def __init__(self, a: str, b: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a, self.b = Tokenizer.from_str(a), sentencepiece.SentencePieceProcessor(model_proto=b)
        self.a.encode_special_tokens = True
        letters = byte_letters()
        entries = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.bytes_a = [bytes(letters[c] for c in e) if letters.keys() >= set(e) else b"" for e in entries]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.size_a, self.size_b = (np.array([len(t) for t in side]) for side in (self.bytes_a, self.bytes_b))
        # Ids as they are written: within a group before a comma, last on side A before a bar, last on side B before a semicolon.
        self.names = [f"{i}{end}" for side, last in ((entries, "|"), (pieces, ";")) for end in ("," + last) for i in range(len(side))]
        self._clear()

    def _clear(self) -> None:
        self.index: dict[str, int] = {}
        self.written: list[str] = []
        self.numbers = np.zeros((0, 5), np.int64)  # tokens of A and B, groups, links, distinct links
        self.pairs = self.times = np.zeros(0, np.int64)
        self.held = 0

    def _ids(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of both sides; None if one of them does not give the text back byte by byte."""
        raw = b" " + text.encode()
        a, b = self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, self.b.encode(text)
        whole = b"".join(map(self.bytes_a.__getitem__, a)) == raw == b"".join(map(self.bytes_b.__getitem__, b))
        return (np.array(a, np.int64), np.array(b, np.int64)) if whole else None

    def learn(self, new: list[str]) -> None:
        """Encodes chunks not met before; those not given back byte by byte get -1 tokens.

        Chunks without white space at their ends are encoded many at a time, with single spaces between them.
        """
        inner, bundles = [], []
        for c in new:
            if c[0].isspace() or c[-1].isspace():
                bundles.append([c])
            else:
                inner.append(c)
        bundles += [inner[i:i + BUNDLE] for i in range(0, len(inner), BUNDLE)]
        known, ids, void = [], [], []
        while bundles:
            bundle = bundles.pop()
            if found := self._ids(" ".join(bundle)):
                known += bundle
                ids.append(found)
            elif len(bundle) > 1:
                half = len(bundle) // 2
                bundles += [bundle[:half], bundle[half:]]
            else:
                void += bundle
        at = len(self.index)
        self.index.update(zip(known + void, range(at, at + len(new))))
        if known:
            self._align(np.array([len(c.encode()) + 1 for c in known]), *map(np.concatenate, zip(*ids)))
        self.written += [""] * len(void)
        self.numbers = np.concatenate([self.numbers, np.tile([-1, 0, 0, 0, 0], (len(void), 1))])
        self.held += sum(map(len, new)) + CHUNK_BYTES * len(new)

    def _align(self, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
        """Adds chunks of these sizes, whose ids stand one after the other."""
        stops = np.cumsum(sizes)
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        n_a, n_b = (np.diff(np.searchsorted(e, stops, side="right"), prepend=0) for e in (ends_a, ends_b))
        ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        of_a, of_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        groups = np.diff(np.searchsorted(ends, stops, side="right"), prepend=0)
        in_a, in_b = np.bincount(of_a, minlength=len(ends)), np.bincount(of_b, minlength=len(ends))
        chunk = np.repeat(np.arange(len(sizes)), groups)

        last_a, last_b = (np.diff(of, append=-1) != 0 for of in (of_a, of_b))
        names = np.concatenate([a + len(self.size_a) * last_a, 2 * len(self.size_a) + b + len(self.size_b) * last_b])
        names = names[np.argsort(np.concatenate([2 * of_a, 2 * of_b + 1]), kind="stable")]
        names, stops = [*map(self.names.__getitem__, names.tolist())], np.cumsum(n_a + n_b).tolist()
        self.written += ["".join(names[i:j]) for i, j in zip([0, *stops], stops)]

        # Each distinct A id of a group with each distinct B id, weighted by how often both occur there.
        (key_a, times_a), (key_b, times_b) = (np.unique(of << 32 | ids, return_counts=True) for of, ids in ((of_a, a), (of_b, b)))
        starts = np.searchsorted(key_b >> 32, np.arange(len(ends) + 1))
        group = key_a >> 32
        partners = np.diff(starts)[group]
        other = _spans(starts[group], partners)
        self.pairs = np.concatenate([self.pairs, np.repeat(key_a << 32, partners) | (key_b[other] & 0xFFFFFFFF)])
        self.times = np.concatenate([self.times, np.repeat(times_a, partners) * times_b[other]])
        distinct = np.bincount(chunk[group], partners, len(sizes)).astype(np.int64)
        links = np.bincount(chunk, in_a * in_b, len(sizes)).astype(np.int64)
        self.numbers = np.concatenate([self.numbers, np.stack([n_a, n_b, groups, links, distinct], axis=1)])

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Numbers and written groups of each text; then pair, text and times of all links, sorted by pair."""
        if self.held > TABLE_BYTES:
            self._clear()
        split = [CUT.split(t) if t else [] for t in texts]
        if new := list({c for found in split for c in found} - self.index.keys()):
            self.learn(new)
        found = np.array([*map(self.index.__getitem__, chain.from_iterable(split))], np.int64)
        text = np.repeat(np.arange(len(texts)), [len(s) for s in split])
        void = np.bincount(text, self.numbers[found, 0] < 0, len(texts)) > 0
        found, text = found[~void[text]], text[~void[text]]
        numbers = np.stack([np.bincount(text, self.numbers[found, i], len(texts)).astype(np.int64) for i in range(4)], axis=1)
        digests, at = [], 0
        for n in np.bincount(text, minlength=len(texts)).tolist():
            digests.append(sha256("".join(map(self.written.__getitem__, found[at:at + n].tolist()))[:-1].encode()).hexdigest() if n else "")
            at += n

        both, often = np.unique(text << 32 | found, return_counts=True)
        text, found = both >> 32, both & 0xFFFFFFFF
        distinct = np.maximum(self.numbers[:, 4], 0)
        starts = np.cumsum(distinct) - distinct
        links = _spans(starts[found], distinct[found])
        text, often = np.repeat(text, distinct[found]), np.repeat(often, distinct[found])
        pair, times = self.pairs[links], self.times[links] * often
        order = np.lexsort((text, pair))
        pair, text = pair[order], text[order]
        first = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | (text[1:] != text[:-1])]) if len(pair) else [])
        return numbers, digests, pair[first], text[first], np.add.reduceat(times[order], first) if len(first) else times


def _runs(pair: np.ndarray, text: np.ndarray, times: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """For each radix of the A id: pairs with their number of texts, and the texts and times of each pair."""
    radix = (pair >> 32) % RADIXES
    for r in np.flatnonzero(np.bincount(radix)).tolist():
        own = radix == r
        pairs, counts = np.unique(pair[own], return_counts=True)
        yield r, _pack(np.diff(pairs, prepend=0), counts), _pack(text[own], times[own])


def _by_side(run: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The pairs and counts of a run for one A id after the other."""
    pairs, counts, *_ = _unpack(run)
    pairs = np.cumsum(pairs)
    sides = pairs >> 32
    edges = [*np.flatnonzero(np.diff(sides, prepend=-1)).tolist(), len(pairs)]
    for i, j in zip(edges, edges[1:]):
        yield int(sides[i]), pairs[i:j], counts[i:j]


def merge_runs(runs: list[bytes]) -> bytes:
    """One run of all pairs with their summed counts, and whether a count is the highest of its A id."""
    merged = []
    for _, parts in groupby(heapq.merge(*map(_by_side, runs), key=lambda x: x[0]), key=lambda x: x[0]):
        _, pairs, counts = zip(*parts)
        found, at = np.unique(np.concatenate(pairs), return_inverse=True)
        sums = np.bincount(at, np.concatenate(counts)).astype(np.int64)
        merged.append((found, sums, sums == sums.max()))
    pairs, sums, best = map(np.concatenate, zip(*merged))
    return _pack(np.diff(pairs, prepend=0), sums, best)


def _merged(runs: DataFrame, keys: list[str]) -> DataFrame:
    """One run for each combination of the keys; at most ``FAN_IN`` runs wait at a time."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((tuple(c[i].as_py() for c in batch.columns[:-1]), batch[-1][i].as_py()) for batch in batches for i in range(len(batch)))
        for key, some in groupby(rows, key=lambda row: row[0]):
            waiting = []
            for _, run in some:
                waiting.append(run)
                if len(waiting) == FAN_IN:
                    waiting = [merge_runs(waiting)]
            yield pa.RecordBatch.from_arrays([*(pa.array([k], pa.int32()) for k in key), pa.array([merge_runs(waiting)], pa.binary())], [*keys, "pairs"])

    return runs.select(*keys, "pairs").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merge, f"{', '.join(f'{k} int' for k in keys)}, pairs binary")


def _gains(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the documents of each run gain from the counts, which come before the runs of their radix."""
    for batch in rows:
        for first, pairs, links in zip(*(batch[c].to_pylist() for c in ("first", "pairs", "links"))):
            if links is None:
                known, counts, best = _unpack(pairs)
                known = np.cumsum(known)
                continue
            pairs, texts = _unpack(pairs)
            at = np.repeat(np.searchsorted(known, np.cumsum(pairs)), texts)
            text, times = _unpack(links)
            gained, where = np.unique(text, return_inverse=True)
            sums = [np.zeros(len(gained), np.int64) for _ in range(2)]
            for s, worth in zip(sums, (best, counts)):
                np.add.at(s, where, times * worth[at])
            yield pa.RecordBatch.from_arrays([pa.array(first + gained), *map(pa.array, sums)], ["at", "n_best", "count_sum"])


def align_tokens(df: DataFrame, text: str = "text", a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """All columns but the text, with the ``MEASURES``, which replace columns of these names.

    ``a_path`` is a byte-level vocabulary, by default ``byte_bpe_50k.json`` in the folder
    TOKENIZER_DIR, and ``b_path`` a SentencePiece model, by default ``piece_bpe_32k.model``.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(a_path or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f, open(b_path or os.path.join(folder, "piece_bpe_32k.model"), "rb") as g:
        models = df.sparkSession.sparkContext.broadcast((json.dumps(json.load(f)), g.read()))
    kept = [c for c in df.columns if c != text and c.lower() not in MEASURES]
    source = df.select(F.struct(*[quoted(c) for c in kept], F.lit(0)).alias("row"), quoted(text).alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, at = Aligner(*models.value), TaskContext.get().partitionId() << 33
        for batch in batches:
            done = 0
            for part in chunks(batch["text"], TEXT_BYTES):
                numbers, digests, *links = aligner.align(part.to_pylist())
                n, runs = len(part), [*_runs(*links)]
                columns = [pa.array(range(at, at + n), pa.int64()), *map(pa.array, numbers.T), pa.array(digests, pa.string())]
                columns = [pa.concat_arrays([c, pa.nulls(len(runs), c.type)]) for c in columns]
                rows = batch["row"].slice(done, n)
                of_run = [pa.concat_arrays([pa.nulls(n, t), pa.array(c, t)]) for t, c in zip(
                    (pa.int64(), pa.int32(), pa.binary(), pa.binary()), zip(*((at, *r) for r in runs)) if runs else [[]] * 4)]
                yield pa.RecordBatch.from_arrays([pa.concat_arrays([rows, pa.nulls(len(runs), rows.type)]), *columns, *of_run],
                                                 ["row", "at", *MEASURES[:4], "groups_sha256", "first", "radix", "pairs", "links"])
                done, at = done + n, at + n

    found = materialize(source.mapInArrow(read, f"row {source.schema['row'].dataType.simpleString()}, at bigint, n_a bigint, n_b bigint, n_groups bigint, "
                                                "n_links bigint, groups_sha256 string, first bigint, radix int, pairs binary, links binary"), "token-links")
    runs = found.where("radix is not null").select("first", "radix", "pairs", "links")
    parts = runs.count() // (RADIXES * FAN_IN) + 1
    runs = runs.withColumn("part", F.pmod(F.xxhash64("first"), F.lit(parts)).cast("int"))
    counts = reduce(_merged, [["radix", "part"], ["radix"]] if parts > 1 else [["radix"]], runs)
    counts = counts.select(F.lit(None).cast("bigint").alias("first"), "radix", "pairs", F.lit(None).cast("binary").alias("links"),
                           F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    gains = (runs.unionByName(counts).repartition("radix", "part").sortWithinPartitions("radix", "part", F.col("first").asc_nulls_first())
             .mapInArrow(_gains, "at bigint, n_best bigint, count_sum bigint").groupBy("at").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    docs = found.where("at is not null").join(gains, "at", "left")
    return docs.select(*[F.col("row")[c].alias(c) for c in kept], *[F.coalesce(c, F.lit(0)).alias(c) for c in MEASURES[:-1]], "groups_sha256")


def document_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups, links and corpus-wide pair counts of every document."""
    return align_tokens(spark.read.parquet(f"{source_dir}/documents.parquet").select(F.col("doc_id").cast("long"), "text"))
