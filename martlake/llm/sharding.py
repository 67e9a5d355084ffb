"""Shards of nearly equal size that never split the copies of a text.

Documents with the same text are one group, and groups are ordered by a hash of the
text, which mixes all kinds of texts. A group larger than an equal share gets a shard
of its own. The rest is cut into contiguous runs whose largest is as small as any cut
can make it: a binary search over the capacity of a shard, each tried by filling
shards greedily.

The search works on a bounded number of sums over ranges of hashes. Where a range with
several groups stops a shard from being filled, only that range is summed again in
finer parts. The search ends when single groups stand at all places that matter, which
proves the capacity to be the smallest over the groups themselves.

Null and empty texts are one group; each document weighs ``ROW_BYTES`` more than its
text, so that empty ones weigh something too. Repeated rows are rows of their own.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.llm.arrays import quoted
from martlake.session import materialize

SHARDS = 24
ROW_BYTES = 8
FIRST_BITS = 12
MORE_BITS = 8
FEW_GROUPS = 1 << 12
POSITION_BITS = 33  # of monotonically_increasing_id


class Range(NamedTuple):
    """Groups whose keys share their first bits: the smallest possible key, their number and sizes."""

    start: int
    bits: int
    size: int
    groups: int


def fill(sums: list[int], shards: int, capacity: int) -> list[int]:
    """Where greedily filled shards end, given running sums from 0; the last end is short of the end if they do not suffice."""
    ends, at = [], 0
    for _ in range(shards):
        at = bisect_right(sums, sums[at] + capacity) - 1
        ends.append(at)
    return ends


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least size of the largest of ``shards`` contiguous runs."""
    sums = [0, *accumulate(sizes)]
    low, high = max([-(-sums[-1] // shards), *sizes]), sums[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fill(sums, shards, middle)[-1] == len(sizes) else (middle + 1, high)
    return low


def even_cuts(sizes: list[int], shards: int, capacity: int) -> list[int]:
    """Ends of runs within the capacity, each as near to an equal share of what is left as the later ones allow."""
    sums = [0, *accumulate(sizes)]
    earliest = [len(sizes)]  # where a run must end at the earliest for those after it to hold the rest
    for _ in range(shards - 1):
        earliest.append(bisect_left(sums, sums[earliest[-1]] - capacity))
    ends, at = [], 0
    for left in range(shards, 0, -1):
        latest = bisect_right(sums, sums[at] + capacity) - 1
        wanted = sums[at] + (sums[-1] - sums[at]) / left
        near = bisect_left(sums, wanted, at, latest)
        if near > at and wanted - sums[near - 1] < sums[near] - wanted:
            near -= 1
        at = min(max(near, earliest[left - 1]), latest)
        ends.append(at)
    return ends


def _sum_ranges(groups: DataFrame, bits: int) -> list[Range]:
    prefix = F.shiftright("key", 64 - bits)
    found = groups.groupBy(prefix.alias("prefix")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
    return [Range(r["prefix"] << (64 - bits), bits, int(r["bytes"]), r["n"]) for r in found.collect()]


def _finer(groups: DataFrame, ranges: list[Range]) -> list[Range]:
    """The same groups in finer ranges, single groups where a range has only a few."""
    found = []
    for bits in sorted({(r.bits, r.groups <= FEW_GROUPS) for r in ranges}):
        some = [r for r in ranges if (r.bits, r.groups <= FEW_GROUPS) == bits]
        inside = reduce(Column.__or__, (F.col("key").between(r.start, r.start + (1 << (64 - r.bits)) - 1) for r in some))
        found += _sum_ranges(groups.where(inside), 64 if bits[1] else min(64, bits[0] + MORE_BITS))
    return found


def find_cuts(groups: DataFrame, shards: int) -> list[int]:
    """First keys of all shards but the first, for groups with ``key`` and ``bytes``."""
    ranges = sorted(_sum_ranges(groups, FIRST_BITS))
    while ranges:
        sizes = [r.size for r in ranges]
        capacity = smallest_capacity(sizes, shards)
        sums = [0, *accumulate(sizes)]
        stops = {i for less in (capacity - 1, -(-sums[-1] // shards)) for i in fill(sums, shards, less) if i < len(ranges)}
        coarse = [ranges[i] for i in sorted(stops) if ranges[i].groups > 1]
        if not coarse:
            ends = even_cuts(sizes, shards, capacity)
            return [ranges[i].start if i < len(ranges) else (1 << 63) - 1 for i in ends[:-1]]
        ranges = sorted([r for r in ranges if r not in set(coarse)] + _finer(groups, coarse))
    return []


def _oversized(groups: DataFrame, shards: int) -> list[int]:
    """Keys of groups larger than an equal share of what is left without the larger ones."""
    total = int(groups.agg(F.sum("bytes")).first()[0] or 0)
    keys = []
    for key, size in groups.orderBy(F.desc("bytes"), "key").limit(shards - 1).collect():
        if size * (shards - len(keys)) <= total:
            break
        keys.append(key)
        total -= int(size)
    return keys


def _number(rows: DataFrame) -> DataFrame:
    """Adds ``slot``, from 0 without gaps in each shard, in the order of text hash and id."""
    order = ["shard", "key", "id"]
    placed = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "ordered-rows")
    placed = placed.withColumn("part", F.shiftright("at", POSITION_BITS))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy("part", "shard").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    runs = runs.select("part", "shard", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    # One row for each partition and shard that it touches.
    return placed.join(F.broadcast(runs), ["part", "shard"]).withColumn("slot", F.col("at") + F.col("shift"))


def assign_shards(df: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns but the text, with ``size``, ``text_crc32``, ``shard`` and ``slot``, which replace columns of these names."""
    new = ["size", "text_crc32", "shard", "slot"]
    kept = [c for c in df.columns if c != text and c.lower() not in new]
    body = F.coalesce(quoted(text), F.lit(""))
    rows = df.select(F.struct(*[quoted(c) for c in kept], F.lit(0)).alias("row"), quoted(doc_id).alias("id"), F.xxhash64(body).alias("key"),
                     (F.octet_length(body) + ROW_BYTES).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"))
    rows = materialize(rows, "text-sizes")
    groups = rows.groupBy("key").agg(F.sum("size").alias("bytes"))
    groups = materialize(groups.repartitionByRange("key").sortWithinPartitions("key"), "group-sizes")
    alone = _oversized(groups, shards)
    cuts = find_cuts(groups.where(~F.col("key").isin(alone)) if alone else groups, shards - len(alone))
    shard = reduce(Column.__add__, [(F.col("key") >= c).cast("int") for c in cuts], F.lit(0))
    for i, key in enumerate(alone):
        shard = F.when(F.col("key") == key, shards - len(alone) + i).otherwise(shard)
    numbered = _number(rows.withColumn("shard", shard))
    return numbered.select(*[F.col("row")[c].alias(c) for c in kept], *new)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Puts every document into one of 24 shards of nearly equal bytes."""
    placed = assign_shards(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
