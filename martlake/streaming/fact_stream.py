"""Order lines arriving as a stream, appended to the sales fact exactly once.

Each micro-batch stages its lines (trim strings, drop incomplete rows), turns
them into fact rows with a stream-static join against the per-order keys and
the product and seller dimensions, and drops fact rows already emitted by an
earlier batch (streaming de-duplication, whose state lives in the query's
checkpoint). The sink writes each batch into its own ``batch=<id>`` folder
with overwrite, so a batch replayed after a failure replaces its own output
instead of appending twice. A restart resumes from the checkpoint.

Lines that arrive late are ordinary rows: there is no event-time watermark,
so none is dropped; the de-duplication state grows with the distinct fact
rows, which a cluster keeps in the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators.staging import drop_incomplete, trim_strings
from martlake.plans.star_sql import FACT_SALES_SQL
from martlake.schemas import SOURCE_SCHEMAS

# Once the stream has read every line, the fact table equals the batch build.
STREAM_FACT_SALES_RESULT_SQL = FACT_SALES_SQL

FACT_COLUMNS = ["order_id", "order_id_item", "date_key", "customer_key", "product_key", "seller_key",
                "order_info_key", "price", "freight_value", "total_item_value"]


def stream_files(spark: SparkSession, name: str, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of a source table under ``path`` (a folder or a file pattern) read as a stream, all that are there at once unless limited."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(path)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_files(spark, "order_items", path, max_files_per_trigger)


def fact_rows(lines: DataFrame, keys_by_order: DataFrame, dim_product: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Staged lines to fact rows (stream-static left joins), de-duplicated across batches."""
    staged = drop_incomplete(trim_strings(lines))
    joined = staged.join(keys_by_order, "order_id", "left") \
        .join(dim_product.select("product_id", "product_key"), "product_id", "left") \
        .join(dim_seller.select("seller_id", "seller_key"), "seller_id", "left")
    facts = joined.select(
        "order_id", F.col("order_item_id").alias("order_id_item"), "date_key", "customer_key", "product_key",
        "seller_key", "order_info_key", "price", "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_item_value"))
    return facts.dropDuplicates(FACT_COLUMNS)


def append_batches(fact_path: str):
    """foreachBatch sink writing each micro-batch to its own idempotent folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{fact_path}/batch={batch_id}")
    return write


def run_fact_stream(spark: SparkSession, lines_path: str, keys_by_order: DataFrame, dim_product: DataFrame,
                    dim_seller: DataFrame, fact_path: str, checkpoint: str) -> DataFrame:
    """Process every available line file, stop, and return the fact table written so far."""
    facts = fact_rows(stream_lines(spark, lines_path), keys_by_order, dim_product, dim_seller)
    query = facts.writeStream.foreachBatch(append_batches(fact_path)) \
        .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.schema(facts.schema).parquet(fact_path).select(*FACT_COLUMNS)
