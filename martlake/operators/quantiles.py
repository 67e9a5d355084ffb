"""Exact, linearly interpolated quantiles computed as distributed prefix counts.

Values are first reduced to (group, column, value, multiplicity), then
range-partitioned and sorted, so a large group spreads over many tasks
instead of being gathered into one. Running counts within each partition
plus per-partition offsets give every distinct value its rank interval; the
few ranks a quantile needs are matched against those intervals. Memory per
task is bounded by the partition size, not by the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.session import checkpoint_root, materialize


def long_values(df: DataFrame, value_cols, group_cols=()) -> DataFrame:
    """Stack value columns into (group..., _col, _v) rows, nulls dropped."""
    parts = F.explode(F.array(*[
        F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_v")) for c in value_cols
    ])).alias("_s")
    return df.select(*group_cols, parts).select(*group_cols, "_s._col", "_s._v") \
        .where(F.col("_v").isNotNull() & ~F.isnan("_v"))


def value_spans(long_df: DataFrame, keys, weight: str | None = None) -> DataFrame:
    """Rank intervals of the distinct values of ``_v`` within each ``keys`` group.

    Returns (keys..., _v, n, _lo, _hi): the value occupies 0-based sorted
    positions _lo .. _hi - 1 among the group's n values. The spans come from
    range-partitioned value counts, running counts per partition slice and
    slice offsets, so no group is gathered into a single task. A row stands for
    ``weight`` equal ones if that column is named.
    """
    spark = long_df.sparkSession
    checkpoint_root(spark)
    keys = list(keys)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = long_df.groupBy(*keys, "_v").agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_n"))
    order = [F.col(k).asc_nulls_last() for k in keys] + [F.col("_v").asc()]
    ranked = materialize(
        counts.repartitionByRange(parts, *order).sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id()), "spans")
    # Running count inside each (partition, group) slice, then offsets of earlier slices.
    within = Window.partitionBy("_part", *keys).orderBy("_v") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranked.withColumn("_upto", F.sum("_n").over(within))
    slices = ranked.groupBy(*keys, "_part").agg(F.sum("_n").alias("_slice"))
    earlier = Window.partitionBy(*keys).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(*keys, "_part", F.coalesce(F.sum("_slice").over(earlier), F.lit(0)).alias("_off"),
                           F.sum("_slice").over(Window.partitionBy(*keys)).alias("n"))
    joined = local.alias("l").join(
        slices.alias("s"),
        [F.col(f"l.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys] + [F.col("l._part") == F.col("s._part")])
    return joined.select(*[F.col(f"l.{k}").alias(k) for k in keys], F.col("l._v").alias("_v"), F.col("s.n").alias("n"),
                         (F.col("s._off") + F.col("l._upto") - F.col("l._n")).alias("_lo"),
                         (F.col("s._off") + F.col("l._upto")).alias("_hi"))


def exact_quantiles(df: DataFrame, value_cols, probs, group_cols=()) -> DataFrame:
    """One row per (group..., column) with ``n`` and one column ``q_<i>`` per prob.

    Quantile p is the linear interpolation between the sorted values at
    positions floor((n-1)p) and ceil((n-1)p), 0-based.
    """
    group_cols = list(group_cols)
    keys = group_cols + ["_col"]
    long = long_values(df, value_cols, group_cols)
    spans = value_spans(long, keys)
    totals = spans.select(*keys, "n").distinct()
    wanted = totals.select(*keys, "n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.lit(float(p)).alias("_p")) for i, p in enumerate(probs)
    ])).alias("_q")).select(*keys, "n", "_q._i", "_q._p") \
        .withColumn("_h", (F.col("n") - 1) * F.col("_p")) \
        .withColumn("_r", F.explode(F.array(F.floor("_h"), F.ceil("_h")).cast("array<long>")))
    hits = wanted.alias("w").join(spans.alias("s"), [F.col(f"w.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]) \
        .where((F.col("s._lo") <= F.col("w._r")) & (F.col("w._r") < F.col("s._hi"))) \
        .select(*[F.col(f"w.{k}").alias(k) for k in keys], F.col("w.n").alias("n"), "w._i", "w._h", "w._r",
                F.col("s._v").alias("_v"))
    per_prob = hits.groupBy(*keys, "n", "_i", "_h").agg(
        F.min_by("_v", "_r").alias("_a"), F.max_by("_v", "_r").alias("_b"))
    value = F.col("_a") + (F.col("_h") - F.floor("_h")) * (F.col("_b") - F.col("_a"))
    out = per_prob.groupBy(*keys, "n").agg(*[
        F.max(F.when(F.col("_i") == i, value)).alias(f"q_{i}") for i in range(len(probs))
    ])
    return out.withColumnRenamed("_col", "column_name")


def quantile_columns(df: DataFrame, value_cols, probs, names, group_cols=()) -> DataFrame:
    """``exact_quantiles`` with the quantile columns renamed to ``names``."""
    out = exact_quantiles(df, value_cols, probs, group_cols)
    for i, name in enumerate(names):
        out = out.withColumnRenamed(f"q_{i}", name)
    return out
