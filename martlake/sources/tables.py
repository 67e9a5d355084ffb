"""Reading the source tables of a folder with their declared schemas."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, FractionalType, LongType, StringType, TimestampType

from martlake.functions.columns import text_to_double, text_to_long, text_to_utc, whole_number
from martlake.schemas import SOURCE_KEYS, SOURCE_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


TIME_NAME = re.compile("date|time", re.IGNORECASE)


def _converted(name: str, source: DataType, target: DataType) -> Column:
    """The column in its declared type; values that do not convert become null."""
    if isinstance(source, StringType) and isinstance(target, LongType):
        return text_to_long(name)
    if isinstance(source, StringType) and isinstance(target, DoubleType):
        return text_to_double(name)
    if isinstance(source, (StringType, DateType)) and isinstance(target, TimestampType):
        return text_to_utc(F.col(name).cast("string"))
    if isinstance(source, FractionalType) and isinstance(target, LongType):
        return whole_number(name)
    return F.col(name).try_cast(target)


def conversions(df: DataFrame, name: str) -> dict[str, Column]:
    """For each column of a source table, the expression that gives its value in the right type.

    Declared columns come first, absent ones as nulls. Others are kept; those that are
    text and have "date" or "time" in their name become UTC timestamps.
    """
    schema, present = SOURCE_SCHEMAS[name], {f.name: f.dataType for f in df.schema.fields}
    missing_keys = [k for k in SOURCE_KEYS[name] if k not in present]
    if missing_keys:
        raise ValueError(f"{name}: key columns missing: {missing_keys}")
    columns = {f.name: _converted(f.name, present[f.name], f.dataType) if f.name in present else F.lit(None).cast(f.dataType) for f in schema.fields}
    for c, kind in present.items():
        if c not in columns:
            columns[c] = _converted(c, kind, TimestampType()) if TIME_NAME.search(c) and isinstance(kind, (StringType, DateType)) else F.col(f"`{c}`")
    return columns


def conform(df: DataFrame, name: str) -> DataFrame:
    """Trim column names, fail on a missing key column, convert columns to their types.

    A value that does not convert, such as text in a number column, becomes null.
    """
    trimmed = df.toDF(*[c.strip() for c in df.columns])
    return trimmed.select(*[value.alias(c) for c, value in conversions(trimmed, name).items()])


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table, read whole from ``<source_dir>/<name>.parquet`` and conformed."""
    return conform(spark.read.parquet(table_path(source_dir, name)), name)


def read_sources(spark: SparkSession, source_dir: str, names=None) -> dict[str, DataFrame]:
    return {n: read_source(spark, source_dir, n) for n in (names or list(SOURCE_SCHEMAS))}
