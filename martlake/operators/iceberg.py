"""Iceberg cells: optional top-k by a ranking measure, then a support threshold.

The threshold is relative: a cell survives when its support is at least
``min_sup`` times the largest support among the cells left after top-k. The
maximum is a scalar subquery over at most k (or all grouped) cells, so no
join is needed to apply it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def validate_min_sup(min_sup: float | None) -> None:
    """``min_sup`` must lie in [0.1, 0.9], or be None to skip the threshold."""
    if min_sup is None:
        return
    if not isinstance(min_sup, (int, float)) or not 0.1 <= float(min_sup) <= 0.9:
        raise ValueError(f"min_sup must be within [0.1, 0.9], got {min_sup!r}")


def top_k(cells: DataFrame, k: int | None, rank_by: str, then_by: str, dims) -> DataFrame:
    """The k cells with the highest ``rank_by`` (nulls last), ties by ``then_by`` then dims.

    Planned as a per-partition top-k followed by a merge of k rows per partition.
    """
    if k is None:
        return cells
    if k < 0:
        raise ValueError("k must be non-negative")
    order = [F.col(rank_by).desc_nulls_last(), F.col(then_by).desc_nulls_last()]
    order += [F.col(d).asc_nulls_last() for d in dims]
    return cells.orderBy(*order).limit(k)


def iceberg(cells: DataFrame, support: str, min_sup: float | None, k: int | None = None,
            rank_by: str | None = None, dims=()) -> DataFrame:
    """Top-k by ``rank_by`` (when k is given), then keep support >= min_sup x max support."""
    validate_min_sup(min_sup)
    kept = top_k(cells, k, rank_by or support, support, dims)
    if min_sup is None:
        return kept
    largest = kept.select(F.max(support)).scalar()
    return kept.where(F.col(support) >= F.lit(float(min_sup)) * largest)


def rollup_axis(cells: DataFrame, axis: str, measure: str, n: int = 12) -> DataFrame:
    """Sum a measure of surviving cells along one dimension (null a group), top n."""
    summed = cells.groupBy(axis).agg(F.sum(measure).alias(measure))
    return summed.orderBy(F.col(measure).desc_nulls_last(), F.col(axis).asc_nulls_last()).limit(n)
