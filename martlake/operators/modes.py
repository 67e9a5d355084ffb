"""mode_or_last: the unique most frequent value per group, else the group's last value.

Windows count each value within its group; what follows is a plain aggregate, so any
number of columns and the caller's other aggregates share one pass over the rows. Where
the rows already lie together by group, neither the windows nor the aggregate move them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.columns import nulls_last_key


def with_frequencies(df: DataFrame, key: str, cols, counted: str = "true") -> DataFrame:
    """Adds ``_n_<col>`` for each of ``cols``: how many of the group's rows where ``counted``
    holds have the row's value; 0 for null. ``_i_<col>`` numbers the rows that share a value,
    ``_row`` tells in which order all rows came."""
    if "_row" not in df.columns:
        df = df.withColumn("_row", F.monotonically_increasing_id())
    # The windows only pass on the other columns; as one struct they are copied in one piece.
    rest = [c for c in df.columns if c not in {key, counted, "_row", *cols}]
    if rest:
        df = df.withColumn("_rest", F.struct(*rest)).drop(*rest)
    for c in cols:
        # Both windows have one order, so that one sort and one pass over the rows serve them.
        same = Window.partitionBy(key, c).orderBy(c)
        whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        df = df.withColumns({f"_n_{c}": F.count(F.when(F.expr(counted), F.col(c))).over(whole), f"_i_{c}": F.row_number().over(same)})
    return df.select("*", "_rest.*").drop("_rest") if rest else df


def distinct_values(col: str) -> Column:
    """Aggregate over rows ``with_frequencies``: the number of distinct non-null values of ``col``."""
    return F.count_if(F.col(col).isNotNull() & (F.col(f"_i_{col}") == 1))


def frequent_or_last(col: str, order_cols) -> Column:
    """Aggregate over rows ``with_frequencies``: the unique mode of the non-null values of ``col``,
    or (tie, or no value) the value on the last row by ``order_cols`` ascending with nulls last,
    possibly null.
    """
    # The lowest and the highest of the most frequent values; they agree if there is only one.
    n, value = F.col(f"_n_{col}"), F.col(col).alias("value")
    first, last = F.min(F.struct((-n).alias("n"), value))["value"], F.max(F.struct(n.alias("n"), value))["value"]
    # The key of the last row ends with its value.
    return F.coalesce(F.when(first == last, first), F.max(nulls_last_key(*order_cols, col))[f"v{len(order_cols)}"]).alias(col)


def mode_or_last(df: DataFrame, key: str, cols, order_cols, extra_aggs=()) -> DataFrame:
    """Per ``key``: ``frequent_or_last`` of each of ``cols``, and ``extra_aggs``, which see the rows
    in the order in which they came, so that sums of fractions do not depend on the windows."""
    return with_frequencies(df, key, cols).sortWithinPartitions(key, "_row").groupBy(key).agg(*[frequent_or_last(c, order_cols) for c in cols], *extra_aggs)
