"""Timestamped Parquet snapshots and folder listing through the Hadoop file system.

A snapshot is ``<root>/<table>/run=<run id>/``; Spark's commit writes the
``_SUCCESS`` marker only after every file is in place, so a folder without it
is an incomplete run and is never read. Run ids sort by time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dir(spark: SparkSession, path: str) -> list[dict]:
    """Entries directly under ``path``: name, path, is_dir, length, mtime (ms); [] if absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [{"name": s.getPath().getName(), "path": s.getPath().toString(), "is_dir": s.isDirectory(),
             "length": s.getLen(), "mtime": s.getModificationTime()} for s in fs.listStatus(p)]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the caller wrote itself in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def new_run_id() -> str:
    """Sortable run id: UTC time to the microsecond plus a short random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S_%f") + "_" + uuid.uuid4().hex[:6]


def write_snapshot(df: DataFrame, root: str, table: str, run_id: str) -> str:
    """Write a new Snappy Parquet snapshot of ``df``; older snapshots stay in place."""
    path = f"{root.rstrip('/')}/{table}/run={run_id}"
    df.write.mode("errorifexists").option("compression", "snappy").parquet(path)
    return path


def complete_runs(spark: SparkSession, root: str, table: str) -> list[str]:
    """Paths of the table's complete snapshots, oldest first."""
    runs = [e for e in list_dir(spark, f"{root.rstrip('/')}/{table}") if e["is_dir"] and e["name"].startswith("run=")]
    done = [e for e in runs if exists(spark, f"{e['path']}/_SUCCESS")]
    return [e["path"] for e in sorted(done, key=lambda e: e["name"])]


def latest_snapshot(spark: SparkSession, root: str, table: str) -> str:
    """The newest complete snapshot of ``table``; raises if there is none."""
    runs = complete_runs(spark, root, table)
    if not runs:
        raise FileNotFoundError(f"no complete snapshot of {table} under {root}")
    return runs[-1]


def read_latest(spark: SparkSession, root: str, tables) -> dict[str, DataFrame]:
    return {t: spark.read.parquet(latest_snapshot(spark, root, t)) for t in tables}
