"""The source-to-warehouse job: extract and stage, build the star, load it.

Folders under one job root:
    snapshots/<table>/run=<id>/   staged source snapshots (one per table and run)
    star/run=<id>/<table>/        star tables built from the newest snapshots
    warehouse/<table>/            append-only warehouse tables
Each step finds the previous step's newest complete output, so a run can skip
steps and resume from what an earlier run left.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from martlake.operators.iceberg import validate_min_sup
from martlake.plans import cubes, star, warehouse
from martlake.schemas import SOURCE_TABLES, STAR_TABLES
from martlake.sources import snapshots
from martlake.sources.tables import conform

log = logging.getLogger(__name__)


def extract(spark: SparkSession, sources: dict[str, DataFrame], snapshot_root: str) -> DataFrame:
    """Stage every non-empty source table and write one new snapshot per table.

    Returns (table_name, rows_read, rows_kept, rows_removed). The counts are
    observed during the snapshot write itself, so each table is read once.
    An error in any table stops the extract.
    """
    run_id = snapshots.new_run_id()
    rows = []
    for name, raw in sources.items():
        df = conform(raw, name)
        if df.isEmpty():
            log.warning("source table %s is empty; no snapshot written", name)
            continue
        staged = star.stage_sources({name: df})[name]
        snapshots.write_snapshot(staged.df, snapshot_root, name, run_id)
        report = staged.report()
        log.info("extracted %s: read %d, kept %d", name, report["rows_read"], report["rows_kept"])
        rows.append((name, report["rows_read"], report["rows_kept"], report["rows_removed"]))
    return spark.createDataFrame(rows, "table_name string, rows_read long, rows_kept long, rows_removed long")


def build_star_from_snapshots(spark: SparkSession, snapshot_root: str, star_root: str) -> dict[str, DataFrame]:
    """Build the star from the newest complete snapshots and write it as a new run."""
    staged = snapshots.read_latest(spark, snapshot_root, SOURCE_TABLES)
    tables = star.build_star(staged)
    run = f"{star_root.rstrip('/')}/run={snapshots.new_run_id()}"
    out = {}
    for name in STAR_TABLES:
        tables[name].write.mode("errorifexists").parquet(f"{run}/{name}")
        out[name] = spark.read.parquet(f"{run}/{name}")
    return out


def latest_star(spark: SparkSession, star_root: str) -> dict[str, DataFrame]:
    runs = sorted(e["path"] for e in snapshots.list_dir(spark, star_root)
                  if e["is_dir"] and e["name"].startswith("run=")
                  and all(snapshots.exists(spark, f"{e['path']}/{t}/_SUCCESS") for t in STAR_TABLES))
    if not runs:
        raise FileNotFoundError(f"no complete star build under {star_root}")
    return {t: spark.read.parquet(f"{runs[-1]}/{t}") for t in STAR_TABLES}


def run_etl(spark: SparkSession, sources: dict[str, DataFrame], root: str, skip_extract: bool = False,
            skip_transform: bool = False, skip_load: bool = False) -> DataFrame:
    """Run the three steps (each skippable) and return the warehouse table counts."""
    snap_root, star_root, wh_root = f"{root}/snapshots", f"{root}/star", f"{root}/warehouse"
    if not skip_extract:
        extract(spark, sources, snap_root).collect()
    built = None
    if not skip_transform:
        built = build_star_from_snapshots(spark, snap_root, star_root)
    if not skip_load:
        batch = built or latest_star(spark, star_root)
        loaded = warehouse.load_star(spark, wh_root, batch).collect()
        for r in loaded:
            log.info("warehouse %s: %d inserted, %d rows", r.table_name, r.rows_inserted, r.rows_after)
    return warehouse.table_counts(spark, wh_root)


def refresh(spark: SparkSession, sources: dict[str, DataFrame], root: str, sales_min_sup: float = 0.2,
            logistics_min_sup: float = 0.1, k: int | None = 500) -> DataFrame:
    """Load the warehouse, rebuild both saved cubes from its own tables, and count the rows of every table.

    The thresholds are checked before anything is loaded. Star tables are only appended
    to, cubes are replaced, so a second run on the same sources leaves all counts as they are.
    """
    for min_sup in (sales_min_sup, logistics_min_sup):
        validate_min_sup(min_sup)
    run_etl(spark, sources, root)
    warehouse_root = f"{root}/warehouse"
    tables = {name: warehouse.read_table(spark, warehouse_root, name) for name in STAR_TABLES}
    warehouse.replace_table(cubes.sales_cube(tables, sales_min_sup, k), warehouse_root, cubes.SALES_CUBE)
    warehouse.replace_table(cubes.logistics_cube(tables, logistics_min_sup, k), warehouse_root, cubes.LOGISTICS_CUBE)
    return warehouse.table_counts(spark, warehouse_root)
