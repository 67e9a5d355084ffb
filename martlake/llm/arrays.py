"""Words of whole text columns as flat NumPy arrays, without a Python loop per word.

A batch of texts is one UTF-8 buffer with row offsets. Word bounds and 64-bit
word hashes come from a handful of array passes over that buffer, so a text of
a million words costs what a million one-word texts cost. Separators and letter
case are ASCII only, hence working on bytes gives the same words as working on
characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 2 << 20
SLICE = 1 << 10

_ROOT = 0x9E3779B97F4A7C15 | 5
_UNROOT = pow(_ROOT, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit integers, so that near inputs end far apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letters(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(0x5851F42D4C957F2D))


_CODES = {lower: _letters(lower) for lower in (False, True)}
# Each byte with A-Z folded to a-z.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# Which bytes belong to words: all but ASCII white space, or only letters, digits and all beyond ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[list(WHITE_SPACE)] = False
LETTERS_AND_DIGITS = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_POWERS: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers for texts of up to ``n`` bytes; those for longer ones than a chunk are not kept."""
    if n > CHUNK_BYTES + 1:
        return _powers(_ROOT, n), _powers(_UNROOT, n)
    if not _POWERS:
        _POWERS["up"], _POWERS["down"] = _powers(_ROOT, CHUNK_BYTES + 1), _powers(_UNROOT, CHUNK_BYTES + 1)
    return _POWERS["up"], _POWERS["down"]


@dataclass
class Words:
    """Words of consecutive rows: their hashes, and row i has those from bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def text(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    if data is None or not len(at):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive rows of about ``most`` bytes at a time; a longer single text stays whole."""
    _, at = text_buffer(column)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(at, at[start] + most, side="right")) - 1)
        yield column.slice(start, end - start)
        start = end


def split_words(column: pa.Array, lower: bool = True, inside: np.ndarray = NOT_SPACE) -> Words:
    """Runs of the characters that ``inside`` marks, A-Z folded to a-z if ``lower``."""
    data, at = text_buffer(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(at), np.int64), data)
    inside = inside[data]
    first = np.zeros(len(data) + 1, bool)
    first[at] = True
    starts = np.flatnonzero(inside & np.concatenate([[True], ~inside[:-1] | first[1:-1]]))
    ends = np.flatnonzero(inside & np.concatenate([~inside[1:] | first[1:-1], [True]])) + 1
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[lower][data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, at), data)


def join_runs(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` consecutive words of a row, and each run's row.

    A row with fewer words, but not none, has one run of all its words.
    """
    counts, h = words.counts, words.hashes
    runs = np.where(counts >= n, counts - n + 1, (counts > 0).astype(np.int64))
    rows = np.repeat(np.arange(len(counts)), runs)
    begins = np.arange(len(rows)) - np.repeat(np.cumsum(runs) - runs, runs) + words.bounds[:-1][rows]
    out = np.full(len(rows), n, np.uint64)
    stop = words.bounds[1:][rows]
    for i in range(n):
        there = begins + i < stop
        part = h[np.minimum(begins + i, max(len(h) - 1, 0))] if len(h) else np.zeros(0, np.uint64)
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + np.where(there, part, np.uint64(i + 1)))
    return out, rows


def table_slices(table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's table of numbers as rows (slice, part) for add_tables."""
    parts = np.array_split(table, np.arange(SLICE, len(table), SLICE))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), pa.array([p.tobytes() for p in parts], pa.binary())], ["slice", "part"])


def add_tables(slices: DataFrame, kind: type, most: int | None = None) -> np.ndarray:
    """The sum of the tables of all tasks, number by number; empty if no task sent one.

    Sums above ``most`` become ``most``, and the result then has the numbers' own type.

    Slices are added up one by one wherever they arrive, so no task holds more than
    one table, and the result has one table's size whatever the input.
    """
    wide = np.result_type(kind, np.int64 if np.issubdtype(kind, np.integer) else np.float64)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(batch[0].to_pylist(), batch[1]):
                own = np.frombuffer(part.as_buffer(), kind)
                sums[i] = sums[i] + own if i in sums else own.astype(wide)
        done = [s if most is None else np.minimum(s, most).astype(kind) for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([s.tobytes() for s in done], pa.binary())], ["slice", "part"])

    found = dict(map(tuple, slices.repartition("slice").mapInArrow(add, "slice bigint, part binary").collect()))
    result = wide if most is None else kind
    return np.concatenate([np.frombuffer(found[i], result) for i in sorted(found)]) if found else np.zeros(0, result)


def quoted(name: str) -> Column:
    """A column by its exact name, dots and backquotes included."""
    return F.col("`" + name.replace("`", "``") + "`")


def add_fields(df: DataFrame, value: Column, fields: list[str]) -> DataFrame:
    """``df`` with the fields of a struct as columns; a column of the same name is replaced."""
    new = {f.lower() for f in fields}
    kept = [c for c in df.columns if c.lower() not in new]
    name = "_value"
    while name in (c.lower() for c in df.columns):
        name += "_"
    wide = df.select(*[quoted(c) for c in kept], value.alias(name))
    return wide.select(*[quoted(c) for c in kept], *[F.col(name)[f].alias(f) for f in fields])
