"""Sales cube cells kept current over order lines that arrive as a stream.

Two kinds of state live in the stream's checkpoint: the fact rows seen so far, so that a
repeated line counts once however late it comes, and the running totals of every cell.
After each micro-batch all cells are written as a new version of the saved table.
Readers always find the newest complete version. A batch replayed after a stop writes
the same cells again, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.plans.cubes import sales_cells
from martlake.plans.star_sql import SALES_CUBE_ALL_CELLS_SQL
from martlake.session import materialize
from martlake.sources.snapshots import latest_snapshot, new_run_id, remove, write_snapshot
from martlake.streaming.fact_stream import fact_rows, stream_lines

# Once the stream has read every line, the cells equal those of the batch cube.
STREAM_SALES_CUBE_RESULT_SQL = SALES_CUBE_ALL_CELLS_SQL

TABLE = "sales_cells"
KEPT_VERSIONS = 3


def current_cells(spark: SparkSession, root: str) -> DataFrame:
    """The cells as of the last finished micro-batch; can be read while the stream runs."""
    return spark.read.parquet(latest_snapshot(spark, root, TABLE))


def write_versions(root: str):
    """Sink that writes each batch as a new version and removes those of its own that are no longer needed."""
    written = []

    def write(cells: DataFrame, batch_id: int) -> None:
        written.append(write_snapshot(cells, root, TABLE, f"{new_run_id()}-{batch_id}"))
        while len(written) > KEPT_VERSIONS:
            remove(cells.sparkSession, written.pop(0))

    return write


def run_sales_stream(spark: SparkSession, lines_path: str, keys_by_order: DataFrame, dimensions: dict[str, DataFrame], root: str,
                     checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every order-line file not read before, stop, and return the current cells.

    ``dimensions`` are the five dimension tables by name; order lines find their order's keys in ``keys_by_order``.
    """
    # Written once, as every micro-batch reads them.
    dimensions = {name: materialize(df, name) for name, df in dimensions.items() if name != "fact_sales"}
    lines = stream_lines(spark, lines_path, max_files_per_trigger)
    facts = fact_rows(lines, materialize(keys_by_order, "order_keys"), dimensions["dim_product"], dimensions["dim_seller"])
    query = sales_cells({**dimensions, "fact_sales": facts}).writeStream.outputMode("complete").foreachBatch(write_versions(root)) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return current_cells(spark, root)
