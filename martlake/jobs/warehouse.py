"""Jobs that snapshot the sources, load the warehouse and check it."""

from __future__ import annotations

from martlake.jobs.star import star_schema
from martlake.plans import etl, warehouse
from martlake.schemas import SOURCE_TABLES
from martlake.session import scratch_path
from martlake.sources.inventory import stage_inventory as inventory
from martlake.sources.tables import table_path


def raw_sources(spark, source_dir):
    """The six source tables read whole, as stored."""
    return {n: spark.read.parquet(table_path(source_dir, n)) for n in SOURCE_TABLES}


def extract_source_snapshots(spark, source_dir):
    """Stage each source table into a new timestamped snapshot; report rows read and kept."""
    return etl.extract(spark, raw_sources(spark, source_dir), scratch_path(spark, "snapshots"))


def load_warehouse_incremental(spark, source_dir):
    """Build a star batch and append it to a new, empty warehouse."""
    return warehouse.load_star(spark, scratch_path(spark, "warehouse"), star_schema(spark, source_dir))


def run_etl(spark, source_dir):
    """Extract, build and load into a fresh job folder; warehouse table counts after the run."""
    return etl.run_etl(spark, raw_sources(spark, source_dir), scratch_path(spark, "etl"))


def refresh_warehouse_and_cubes(spark, source_dir):
    """Load a new warehouse, build both iceberg cubes from it, and count the rows of all eight tables."""
    return etl.refresh(spark, raw_sources(spark, source_dir), scratch_path(spark, "refresh"))


def warehouse_table_counts(spark, source_dir):
    """Row counts of the tables found in the warehouse after one run into an empty warehouse."""
    root = scratch_path(spark, "etl")
    etl.run_etl(spark, raw_sources(spark, source_dir), root).collect()
    return warehouse.table_counts(spark, f"{root}/warehouse")


def warehouse_foreign_key_check(spark, source_dir):
    """Null and dangling dimension keys of the built fact table."""
    return warehouse.foreign_key_check(star_schema(spark, source_dir))


def stage_inventory(spark, source_dir):
    """Run the job into a fresh folder, then inventory the source and every stage folder."""
    root = scratch_path(spark, "etl")
    etl.run_etl(spark, raw_sources(spark, source_dir), root).collect()
    return inventory(spark, {"source": source_dir, "snapshots": f"{root}/snapshots", "star": f"{root}/star",
                             "warehouse": f"{root}/warehouse"})
