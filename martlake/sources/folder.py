"""Load every file of a folder as its own dataset, by file suffix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.sources.snapshots import list_dir

# File suffixes and the reader each one uses.
SUFFIX_FORMATS = {
    "csv": "csv", "tsv": "tsv", "parquet": "parquet", "jsonl": "jsonl", "ndjson": "jsonl", "json": "json",
    "txt": "text", "text": "text",
}


def read_file(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """One file (or part-file folder) as a DataFrame in the given format."""
    if fmt == "csv":
        return spark.read.option("header", True).csv(path)
    if fmt == "tsv":
        return spark.read.option("header", True).option("sep", "\t").csv(path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "jsonl":
        return spark.read.json(path)
    if fmt == "json":
        lines = spark.read.json(path)
        if "_corrupt_record" in lines.columns:
            return spark.read.option("multiLine", True).json(path)
        return lines
    if fmt == "text":
        return spark.read.option("wholetext", True).text(path)
    return spark.read.format("binaryFile").load(path)


def read_folder(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Dataset per entry of ``path``: CSV, TSV, Parquet, JSON lines (else one JSON document),
    whole text, or raw bytes for any other suffix. Hidden and marker entries are skipped."""
    out = {}
    for entry in sorted(list_dir(spark, path), key=lambda e: e["name"]):
        name = entry["name"]
        if name.startswith(("_", ".")):
            continue
        suffix = name.rsplit(".", 1)[-1].lower() if "." in name else ""
        out[name] = read_file(spark, entry["path"], SUFFIX_FORMATS.get(suffix, "binary"))
    return out


def folder_summary(spark: SparkSession, datasets: dict[str, DataFrame]) -> DataFrame:
    """(file_name, format, rows, columns) of each loaded dataset."""
    parts = []
    for name, df in datasets.items():
        suffix = name.rsplit(".", 1)[-1].lower() if "." in name else ""
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("file_name"), F.lit(SUFFIX_FORMATS.get(suffix, "binary")).alias("format"),
            F.col("rows").cast("long"), F.lit(",".join(df.columns)).alias("columns")))
    if not parts:
        return spark.createDataFrame([], "file_name string, format string, rows long, columns string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
