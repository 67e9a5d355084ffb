"""Previews, repeatable samples, customer filters and top-quantile selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators.quantiles import exact_quantiles


def preview(df: DataFrame, n: int = 8) -> DataFrame:
    """Any n rows (limit pushdown; reads only as many files as it needs)."""
    return df.limit(n)


def sample_n(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """min(n, rows) input rows, the same for the same input, n and seed.

    Rows are ranked by a seeded hash of their exact columns. Floating-point ones
    can differ in their last digits with the order in which they were added up,
    so they only break ties. The n smallest ranks are taken by a per-partition
    top-n and a merge of n rows per partition.
    """
    inexact = {c for c, t in df.dtypes if t in ("double", "float")}
    exact = [c for c in df.columns if c not in inexact]
    rank = F.xxhash64(F.lit(seed), *[F.col(c) for c in exact])
    return df.withColumn("_rank", rank).orderBy("_rank", *exact, *[c for c in df.columns if c in inexact]).limit(n).drop("_rank")


def filter_rows(df: DataFrame, in_lists: dict | None = None, ranges: dict | None = None) -> DataFrame:
    """IN-list filters (an empty list means no filter) and inclusive ranges; nulls fail."""
    out = df
    for col, values in (in_lists or {}).items():
        if values:
            out = out.where(F.col(col).isin(list(values)))
    for col, (low, high) in (ranges or {}).items():
        out = out.where(F.col(col).between(low, high))
    return out


def keep_top_quantile(df: DataFrame, col: str, q: float = 0.75) -> DataFrame:
    """Rows whose ``col`` is at or above its exact interpolated q-quantile."""
    threshold = exact_quantiles(df, [col], [q]).select("q_0").scalar()
    return df.where(F.col(col) >= threshold)
