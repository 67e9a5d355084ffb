"""Source tables from raw text exports, where anything may stand in any column.

Every column is read as text and converted value by value, so one bad cell costs that
cell and not the load. What could not be read is counted per column while the rows are
written, in the same pass.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martlake.functions.columns import clean_string
from martlake.operators.staging import stage, trim_strings
from martlake.schemas import SOURCE_KEYS
from martlake.sources.tables import conversions

log = logging.getLogger(__name__)


def read_text(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Delimited text with a header, all columns as text, white space kept."""
    read = spark.read.option("header", True).option("sep", sep).option("escape", '"').option("multiLine", True)
    df = read.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return df.toDF(*[c.strip() for c in df.columns])


def import_text(spark: SparkSession, path: str, name: str, root: str, sep: str = ",") -> tuple[DataFrame, dict[str, int]]:
    """Loads an export of the source table ``name``; returns all its rows and the number of unreadable values per column.

    Writes below ``root``: ``rows``, one for each row of the export, and ``staged``, those
    without nulls, each once. Fails if a key column is missing.
    """
    raw = read_text(spark, path, sep)
    columns = conversions(raw, name)
    unreadable = Observation(f"{name}_unreadable")
    counted = raw.observe(unreadable, *[F.count_if(clean_string(F.col(f"`{c}`")).isNotNull() & columns[c].isNull()).alias(c) for c in raw.columns])
    trim_strings(counted.select(*[value.alias(c) for c, value in columns.items()])).write.parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")
    stage(rows, SOURCE_KEYS[name], name).df.write.parquet(f"{root}/staged")
    for column, n in unreadable.get.items():
        if n:
            log.warning("%s.%s: %d values could not be read", name, column, n)
    return rows, dict(unreadable.get)
