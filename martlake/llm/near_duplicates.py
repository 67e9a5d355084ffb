"""Near duplicates: documents linked by the Jaccard similarity of their word shingles, without loss.

A grouped prefix join. All shingles have one global order, rare ones first. Two
sets that are similar enough must share a shingle among the first quarter or so
of each, their prefixes.

1. Documents with the same prefix and the same size form one group; exact copies
   thereby count once.
2. Groups meet on the shingles of their prefixes. A group stays on a shingle if it
   has a partner there that is close enough in size and could overlap enough in
   what follows the shared shingle.
3. The remaining groups are expanded to their members, distinct shingle sets. A
   member stays if a sketch of fixed size, which bounds how far two sets differ,
   allows it a partner. Pairs of these are verified on whole sets.

Only components are wanted, so pairs within one are not all looked at: in a few rounds
every shingle draws one of its sets as a hub, and each set is compared with the nearest
hub that it meets. What this links is one component, and after that only sets of
different components are compared.

The order comes from counts of shingles in a table of fixed size. Sharing a slot
makes a shingle look more frequent, which costs time but never a link.

Null and empty texts have no shingles and are linked with nothing. Repeated rows
and repeated ids are kept; each row gets the component of its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.llm.arrays import add_tables, chunks, join_runs, mix, quoted, split_words, table_slices
from martlake.session import materialize

SHINGLE = 5
PERCENT = 75
COUNT_SLOTS = 1 << 23
MOST_COUNTED = 255
WANTED_SLOTS = 1 << 20
HUB_ROUNDS = 3
SKETCH_BITS = 512


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text."""
    for part in chunks(column):
        hashes, rows = join_runs(split_words(part), SHINGLE)
        stops = np.searchsorted(rows, np.arange(len(part) + 1))
        for start, stop in zip(stops, stops[1:]):
            yield np.unique(hashes[start:stop])


_NONE = np.zeros(0, np.uint64)


def slot_of(hashes: np.ndarray, slots: int) -> np.ndarray:
    return (hashes % np.uint64(slots)).astype(np.int64)


def set_id(shingles: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(mix(mix(shingles).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64)[0])


def sketch_of(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit. Sets differ in at least as many shingles as their sketches in bits."""
    odd = np.bincount(slot_of(mix(shingles), SKETCH_BITS), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def prefix_of(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The shingles, rare ones first, that a similar set cannot all lack."""
    keep = len(shingles) - -(-PERCENT * len(shingles) // 100) + 1
    order = np.lexsort((shingles, counts[slot_of(shingles, len(counts))]))
    return shingles[order[:keep]]


def count_in_slots(df: DataFrame, values: str, slots: int = COUNT_SLOTS) -> np.ndarray:
    """How many hashes fall into each slot, up to ``MOST_COUNTED``. ``values`` names a column of texts, whose shingles count, or of hashes."""
    texts = dict(df.dtypes)[values] == "string"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(slots, np.uint8)
        for batch in batches:
            for part in chunks(batch[0]) if texts else [batch[0]]:
                hashes = np.concatenate([_NONE, *shingle_sets(part)]) if texts else part.to_numpy(zero_copy_only=False).view(np.uint64)
                found, n = np.unique(slot_of(hashes, slots), return_counts=True)
                table[found] = np.minimum(table[found] + n, MOST_COUNTED)
        yield from table_slices(table)

    return add_tables(df.select(values).mapInArrow(count, "slice bigint, part binary"), np.uint8, MOST_COUNTED)


def _set_table(df: DataFrame, text: str, counts) -> DataFrame:
    """``df`` without its text, with the size, id, group and sketch of each row's shingle set."""

    def describe(column: pa.Array) -> pa.Array:
        out = []
        for s in shingle_sets(column):
            out.append({"size": len(s), "set": set_id(s), "group": set_id(prefix_of(s, counts.value)) ^ len(s), "sketch": sketch_of(s)} if len(s) else {"size": 0})
        return pa.array(out, pa.struct([("size", pa.int64()), ("set", pa.int64()), ("group", pa.int64()), ("sketch", pa.list_(pa.int64()))]))

    found = df.select(F.struct(*[quoted(c) for c in df.columns if c != text]).alias("row"),
                      F.arrow_udf(describe, "struct<size:bigint,set:bigint,group:bigint,sketch:array<bigint>>")(quoted(text)).alias("found"))
    return found.select("row", "found.size", "found.set", "found.group", "found.sketch")


def _prefix_index(df: DataFrame, text: str, counts) -> DataFrame:
    """A row for each prefix shingle of each group: the group, its size, and the shingle's place in its order."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch[0]):
                prefixes = ((prefix_of(s, counts.value), len(s)) for s in shingle_sets(part) if len(s))
                if found := {set_id(p) ^ n: (p, n) for p, n in prefixes}:
                    lengths = [len(p) for p, _ in found.values()]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.concatenate([p for p, _ in found.values()]).view(np.int64)), pa.array(np.repeat(np.array(list(found)), lengths)),
                        pa.array(np.repeat(np.array([n for _, n in found.values()], np.int32), lengths)),
                        pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths]))], ["shingle", "group", "size", "place"])

    return df.select(text).mapInArrow(index, "shingle bigint, group bigint, size int, place int")


def _whole_sets(df: DataFrame, text: str, wanted: DataFrame) -> DataFrame:
    """The shingles of each wanted set, once. A table of slots drops most others before they leave their task."""
    slots = df.sparkSession.sparkContext.broadcast(count_in_slots(wanted, "set", WANTED_SLOTS) > 0)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch[0]):
                found = {set_id(s): s for s in shingle_sets(part) if len(s)}
                ids = np.array(list(found), np.int64)
                ids = ids[slots.value[slot_of(ids.view(np.uint64), len(slots.value))]]
                if len(ids):
                    shingles = pa.array([found[i].view(np.int64) for i in ids.tolist()], pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([pa.array(ids), shingles], ["set", "shingles"])

    sets = df.select(text).mapInArrow(read, "set bigint, shingles array<bigint>")
    return sets.join(wanted, "set", "left_semi").dropDuplicates(["set"])


def _can_match(a: str, b: str) -> Column:
    """Whether two sets are close enough in size, and could overlap enough if this is the first shingle they share."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    rest = F.least(size_a - F.col(f"{a}.place"), size_b - F.col(f"{b}.place"))
    return (100 * F.least(size_a, size_b) >= PERCENT * F.greatest(size_a, size_b)) & ((100 + PERCENT) * rest >= PERCENT * (size_a + size_b))


def _different_bits(a: str, b: str) -> Column:
    return sum(F.bit_count(F.get(f"{a}.sketch", F.lit(i)).bitwiseXOR(F.get(f"{b}.sketch", F.lit(i)))) for i in range(SKETCH_BITS // 64))


def _sketches_allow(a: str, b: str) -> Column:
    """Whether two sets differ in few enough bits of their sketches to be similar."""
    size = F.col(f"{a}.size") + F.col(f"{b}.size")
    return (100 + PERCENT) * (size - _different_bits(a, b)) >= 2 * PERCENT * size


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    one = sets.select(F.col("set").alias("a"), F.col("shingles").alias("of_a"))
    two = sets.select(F.col("set").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    both = pairs.distinct().join(one, "a").join(two, "b")
    return both.where((100 + PERCENT) * shared >= PERCENT * (F.size("of_a") + F.size("of_b"))).select("a", "b")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for all nodes of the links (a, b).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest of them. Links only ever
    move to smaller nodes, and their number does not grow.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
        edges = materialize(small.select("e.u", "e.v").where("u <> v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = now


def _linked_sets(df: DataFrame, text: str, described: DataFrame, counts) -> DataFrame:
    """``set`` and ``label`` for all sets that are similar to another one; equal labels mean one component."""
    groups = Window.partitionBy("shingle")
    index = materialize(_prefix_index(df, text, counts).withColumn("low", F.min("group").over(groups)).withColumn("high", F.max("group").over(groups))
                        .where("low <> high").select("shingle", "group", "size", "place").distinct(), "index")
    partner = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.group") != F.col("y.group")) & _can_match("x", "y")
    index = index.alias("x").join(index.alias("y"), partner, "left_semi")
    members = described.where("size > 0").select("group", "set", "size", "sketch").distinct()
    crowded = members.groupBy("group").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low <> high").select("group")
    within = members.join(crowded, "group", "left_semi").select(F.col("group").alias("shingle"), "set", F.col("size").cast("int"), F.lit(0).alias("place"), "sketch")
    met = materialize(index.join(members.select("group", "set", "sketch"), "group").select("shingle", "set", "size", "place", "sketch").unionByName(within), "members")
    partner = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.set") != F.col("y.set")) & _can_match("x", "y") & _sketches_allow("x", "y")
    met = materialize(met.alias("x").join(met.alias("y"), partner, "left_semi"), "met")
    sketches, met = met.select("set", "sketch").distinct(), met.drop("sketch")
    sets = materialize(_whole_sets(df, text, met.select("set").distinct()), "sets")

    links, labelled = None, met.withColumn("label", F.col("set"))
    for step in range(HUB_ROUNDS + 1):
        crowds = labelled.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("shingle")
        mixed = materialize(labelled.join(crowds, "shingle", "left_semi").join(sketches, "set"), "mixed")
        possible = _can_match("x", "h") & _sketches_allow("x", "h")
        if step < HUB_ROUNDS:
            # Each shingle draws a hub of its own, so a set meets many and is held against the nearest.
            drawn = F.struct(F.xxhash64("set", "shingle", F.lit(step)).alias("order"), "label", "set", "size", "place", "sketch")
            hubs = mixed.groupBy("shingle").agg(F.min(drawn).alias("hub")).select("shingle", "hub.*")
            near = mixed.alias("x").join(hubs.alias("h"), "shingle").where("x.label <> h.label").where(possible)
            nearest = F.min(F.struct(_different_bits("x", "h").alias("bits"), F.xxhash64("h.set", F.lit(step)).alias("order"), F.col("h.set").alias("set")))
            pairs = near.groupBy(F.col("x.set").alias("one")).agg(nearest["set"].alias("other"))
        else:  # all that is left between different components
            apart = (F.col("x.shingle") == F.col("h.shingle")) & (F.col("x.label") < F.col("h.label")) & possible
            pairs = mixed.alias("x").join(mixed.alias("h"), apart).select(F.col("x.set").alias("one"), F.col("h.set").alias("other"))
        pairs = pairs.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b"))
        found = materialize(_verified(pairs, sets), "similar")
        links = found if links is None else links.unionByName(found)
        components = connected_components(links)
        labelled = met.join(components, F.col("set") == F.col("node"), "left").select("shingle", "set", "size", "place", F.coalesce("component", "set").alias("label"))
    return components.select(F.col("node").alias("set"), F.col("component").alias("label"))


def find_near_duplicates(df: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (all columns but the text), ``size`` (distinct shingles), ``set`` and ``label``.

    Rows with equal labels are near duplicates, directly or through others. The label of a text without words is null.
    """
    counts = df.sparkSession.sparkContext.broadcast(count_in_slots(df, text))
    described = materialize(_set_table(df, text, counts), "shingle-sets")
    linked = _linked_sets(df, text, described, counts)
    return described.join(linked, "set", "left").select("row", "size", "set", F.coalesce("label", "set").alias("label"))


def keep_one_of_each(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates of a smaller id, null being the largest; of repeated rows one stays.

    Texts without words all stay. Ids may repeat: a row is known by its id and a hash of its text.
    """
    keyed = df.select(quoted(doc_id).alias("id"), F.xxhash64(quoted(text)).alias("key"), quoted(text).alias("text"))
    found = materialize(find_near_duplicates(keyed).where("label is not null").select("row.id", "row.key", "label"), "labelled")
    first = found.groupBy("label").agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first"))
    copies = materialize(found.join(first, "label").where(~(F.col("id").eqNullSafe(F.col("first.id")) & (F.col("key") == F.col("first.key"))))
                         .select("id", "key").distinct(), "copies")
    again = materialize(found.groupBy("id", "key").count().where("count > 1").select("id", "key"), "repeated")

    def rows(of: DataFrame, others: DataFrame, how: str) -> DataFrame:
        return of.join(others, of[doc_id].eqNullSafe(others["id"]) & (F.xxhash64(of[text]) == others["key"]), how)

    kept = rows(df, copies, "left_anti")
    if again.head():
        kept = rows(kept, again, "left_anti").unionByName(rows(kept, again, "left_semi").dropDuplicates([doc_id, text]))
    return kept


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: number of distinct shingles, and the smallest id among its near duplicates."""
    found = find_near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
    found = materialize(found.select("row.doc_id", "size", "label"), "labelled")
    first = found.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return found.join(first, "label", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
