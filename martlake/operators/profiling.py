"""Data-quality profiling operators: nulls, repeats, box statistics, nullity structure.

Every profile is a single aggregation over the input (one pass, partial
aggregation, a few result rows) followed by an ``unpivot`` into long form;
only the nullity linkage merges its columns-by-columns distance matrix on the
driver, whose size depends on the column count, not on the data.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators.quantiles import quantile_columns


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: Spark SQL type name, null count and null percentage of all rows."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    stacked = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                 F.col(f"_n{i}").alias("null_count"), F.lit(i).alias("_pos"))
        for i, c in enumerate(cols)])).alias("_s"))
    return stacked.select(
        F.lit(table_name).alias("table_name"), "_s.column_name", "_s.data_type",
        F.col("_s.null_count").cast("long").alias("null_count"),
        F.try_divide(F.col("_s.null_count") * 100.0, F.col("_rows")).alias("null_percent"))


def null_profile_by(df: DataFrame, by: str) -> DataFrame:
    """Per value of ``by`` (null a group) and column: rows, null count, null percentage."""
    cols = df.columns
    agg = df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"),
                             *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    stacked = agg.select(by, "rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(cols)])).alias("_s"))
    return stacked.select(
        by, "_s.column_name", "rows", F.col("_s.null_count").cast("long").alias("null_count"),
        (F.col("_s.null_count") * 100.0 / F.col("rows")).alias("null_percent"))


def repeated_rows(df: DataFrame) -> DataFrame:
    """Each distinct row occurring at least twice, with its number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def duplicate_summary(df: DataFrame, keys, table_name: str) -> DataFrame:
    """rows, repeated_rows (rows minus distinct rows) and keys carried by 2+ distinct rows."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(*keys).agg(F.count(F.lit(1)).alias("_variants"), F.sum("_copies").alias("_rows"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("_rows") - F.col("_variants")), F.lit(0)).cast("long").alias("repeated_rows"),
        F.count_if(F.col("_variants") >= 2).cast("long").alias("conflicting_keys"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "repeated_rows", "conflicting_keys")


def box_stats(df: DataFrame, cols) -> DataFrame:
    """Count, mean, sample std, min, quartiles, max, IQR and 1.5 x IQR fences per column."""
    moments = df.agg(*[
        F.struct(F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"),
                 F.min(F.col(c).cast("double")).alias("min"), F.max(F.col(c).cast("double")).alias("max"),
                 F.lit(c).alias("column_name")).alias(f"_m{i}")
        for i, c in enumerate(cols)])
    flat = moments.select(F.explode(F.array(*[f"_m{i}" for i in range(len(cols))])).alias("_s")).select("_s.*")
    quarts = quantile_columns(df, cols, [0.25, 0.5, 0.75], ["q1", "median", "q3"]).drop("n")
    joined = flat.join(quarts, "column_name", "left")
    iqr = F.col("q3") - F.col("q1")
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return joined.select(
        "column_name", F.col("count").cast("long").alias("count"), "mean", "std", "min", "q1", "median",
        "q3", "max", iqr.alias("iqr"), (F.col("q1") - 1.5 * iqr).alias("lower_fence"),
        (F.col("q3") + 1.5 * iqr).alias("upper_fence"), order.alias("_order")).orderBy("_order").drop("_order")


def iqr_outliers(df: DataFrame, id_col: str, col: str) -> DataFrame:
    """Rows whose non-null value lies strictly outside the 1.5 x IQR fences of ``col``."""
    fences = box_stats(df, [col]).select("lower_fence", "upper_fence")
    low = fences.select("lower_fence").scalar()
    high = fences.select("upper_fence").scalar()
    value = F.col(col)
    return df.where(value.isNotNull() & ((value < low) | (value > high))).select(
        id_col, col, F.when(value < low, F.lit("low")).otherwise(F.lit("high")).alias("side"))


def rows_with_nulls(df: DataFrame, cols, how: str = "all") -> DataFrame:
    """Rows where all (``how='all'``) or any of ``cols`` are null."""
    checks = [F.col(c).isNull() for c in cols]
    cond = checks[0]
    for c in checks[1:]:
        cond = (cond & c) if how == "all" else (cond | c)
    return df.where(cond)


def _indicator_sums(df: DataFrame, cols) -> dict:
    """Counts of nulls per column and joint nulls / mismatches per pair, in one pass."""
    ind = {c: F.col(c).isNull().cast("long") for c in cols}
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(ind[c]).alias(f"s_{i}") for i, c in enumerate(cols)]
    for (i, a), (j, b) in itertools.combinations(enumerate(cols), 2):
        aggs.append(F.sum(ind[a] * ind[b]).alias(f"j_{i}_{j}"))
    return df.agg(*aggs).first().asDict()


def nullity_correlation(df: DataFrame, cols) -> DataFrame:
    """Pearson correlation of is-null indicators for partly-null columns, pairwise.

    The sums come from one aggregation; the few correlations are formed from
    them in a small DataFrame.
    """
    sums = _indicator_sums(df, cols)
    n = sums["n"] or 0
    partly = [(i, c) for i, c in enumerate(cols) if 0 < (sums[f"s_{i}"] or 0) < n]
    rows = []
    for (i, a), (j, b) in itertools.combinations(partly, 2):
        sa, sb, sab = sums[f"s_{i}"], sums[f"s_{j}"], sums[f"j_{i}_{j}"]
        cov = sab / n - (sa / n) * (sb / n)
        var_a, var_b = sa / n - (sa / n) ** 2, sb / n - (sb / n) ** 2
        rows.append((a, b, cov / math.sqrt(var_a * var_b)))
    return df.sparkSession.createDataFrame(rows, "column_a string, column_b string, correlation double")


def nullity_linkage(df: DataFrame, cols) -> DataFrame:
    """Average-linkage clustering of columns by Euclidean distance between null indicators.

    Returns one row per merge: step, the two merged groups (as sorted column
    lists), their distance and the merged size, in merge order.
    """
    sums = _indicator_sums(df, cols)
    k = len(cols)
    dist = [[0.0] * k for _ in range(k)]
    for i, j in itertools.combinations(range(k), 2):
        mismatch = sums[f"s_{i}"] + sums[f"s_{j}"] - 2 * sums[f"j_{i}_{j}"]
        dist[i][j] = dist[j][i] = math.sqrt(mismatch)
    clusters = {i: [i] for i in range(k)}
    rows = []
    next_id = k
    while len(clusters) > 1:
        best = None
        for a, b in itertools.combinations(sorted(clusters), 2):
            pairs = [dist[x][y] for x in clusters[a] for y in clusters[b]]
            d = sum(pairs) / len(pairs)
            if best is None or d < best[0] - 1e-12:
                best = (d, a, b)
        d, a, b = best
        left, right = clusters.pop(a), clusters.pop(b)
        rows.append((len(rows) + 1, ",".join(cols[x] for x in sorted(left)),
                     ",".join(cols[x] for x in sorted(right)), d, len(left) + len(right)))
        clusters[next_id] = left + right
        next_id += 1
    return df.sparkSession.createDataFrame(
        rows, "step long, left_group string, right_group string, distance double, size long")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-null value of ``col`` and their percentage of non-null rows."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    total = df.where(F.col(col).isNotNull()).select(F.count(F.lit(1))).scalar()
    return counts.select(col, "rows", (F.col("rows") * 100.0 / total).alias("percent"))


def monthly_counts(df: DataFrame, ts_col: str) -> DataFrame:
    """Rows per UTC calendar month ('yyyy-MM') of a non-null timestamp."""
    from martlake.functions.columns import utc_date
    month = F.date_format(utc_date(ts_col), "yyyy-MM")
    return df.where(F.col(ts_col).isNotNull()).groupBy(month.alias("month")) \
        .agg(F.count(F.lit(1)).alias("orders"))
