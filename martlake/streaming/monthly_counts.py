"""Orders per purchase month, maintained over orders read as a stream.

The running count per month is streaming state (one row per month, so it
stays small); there is no watermark, so an order arriving weeks after later
purchases still lands in its own month. Each trigger rewrites the small
result table with the complete counts, and the checkpoint makes a restart
continue from the stored state without counting a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.columns import utc_date
from martlake.plans.quality_sql import MONTHLY_ORDER_COUNTS_SQL
from martlake.streaming.fact_stream import stream_files

# Once the stream has read every order, the counts equal the batch monthly counts.
STREAM_MONTHLY_ORDER_COUNTS_RESULT_SQL = MONTHLY_ORDER_COUNTS_SQL


def monthly_counts(orders: DataFrame) -> DataFrame:
    month = F.date_format(utc_date("order_purchase_timestamp"), "yyyy-MM")
    return orders.where(F.col("order_purchase_timestamp").isNotNull()) \
        .groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("orders"))


def run_monthly_counts(spark: SparkSession, orders_path: str, result_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available order file, stop, and return the current monthly counts."""
    orders = stream_files(spark, "purchase_orders", orders_path, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    query = monthly_counts(orders).writeStream.outputMode("complete").foreachBatch(write) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.parquet(result_path)
