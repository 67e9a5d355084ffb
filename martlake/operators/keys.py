"""Dense surrogate keys 1..n in sort order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the sort keys and sorted within each
partition; ``monotonically_increasing_id`` then encodes (partition, position).
The numbered rows are checkpointed so the sampled range boundaries and
positions stay fixed, per-partition counts (one row per partition, a bound
set by the partition count) become offsets, and a broadcast join adds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.columns import col_
from martlake.session import checkpoint_root, materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits

def dense_keys(df: DataFrame, order_cols, key_name: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``key_name`` numbering rows 1..n ascending by ``order_cols``, nulls last.

    ``order_cols`` should order the rows totally (dimension rows are distinct on
    them); the key column comes first in the output.
    """
    order = [col_(c).asc_nulls_last() for c in order_cols]
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    numbered = (
        materialize(numbered, "keys")
        .withColumn("_part", F.shiftright("_row_id", _POSITION_BITS))
        .withColumn("_pos", F.col("_row_id").bitwiseAND((1 << _POSITION_BITS) - 1))
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    keyed = numbered.join(F.broadcast(offsets), "_part")
    return keyed.select(
        (F.col("_offset") + F.col("_pos") + 1).cast("long").alias(key_name),
        *[F.col(c) for c in df.columns],
    )
