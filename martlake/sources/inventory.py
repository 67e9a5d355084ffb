"""File inventory of job stage folders, read as file metadata only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.sources.snapshots import exists


def stage_inventory(spark: SparkSession, stages: dict[str, str], suffixes=None) -> DataFrame:
    """(stage, suffix, files, total_bytes, newest_modified) per stage folder and file suffix.

    The binary-file source lists files recursively; only path, length and
    modification time are selected, so file contents are never read.
    Hidden and marker files (names starting with '.' or '_') are skipped.
    """
    parts = []
    for stage, path in stages.items():
        if not exists(spark, path):
            continue
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path) \
            .select(F.lit(stage).alias("stage"), "path", "length", "modificationTime")
        parts.append(files)
    if not parts:
        return spark.createDataFrame(
            [], "stage string, suffix string, files long, total_bytes long, newest_modified timestamp")
    files = reduce(lambda a, b: a.unionByName(b), parts) \
        .withColumn("suffix", F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1)))
    if suffixes:
        files = files.where(F.col("suffix").isin([s.lower().lstrip(".") for s in suffixes]))
    return files.groupBy("stage", "suffix").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("total_bytes"),
        F.max("modificationTime").alias("newest_modified"))
