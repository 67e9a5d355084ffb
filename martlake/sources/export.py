"""CSV export of result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as headed CSV files under ``path``, keeping white space in values."""
    (df.write.mode("overwrite").option("header", True).option("sep", sep)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
