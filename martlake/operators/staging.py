"""Staging: trim strings, drop incomplete rows, drop exact repeats, count rows.

Staging is one projection, one filter and one ``dropDuplicates``: a single
shuffle on all columns, with map-side de-duplication before it. Row counts
are gathered with ``observe`` during the same job that consumes the result,
so reporting costs no extra scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martlake.functions.columns import clean_string


@dataclass
class StagedTable:
    """A staged DataFrame with the observations that count rows read and kept."""

    df: DataFrame
    read: Observation
    kept: Observation

    def report(self) -> dict:
        """Rows read, kept and removed; available once ``df`` has been evaluated."""
        rows_read = int(self.read.get["rows"])
        rows_kept = int(self.kept.get["rows"])
        return {"rows_read": rows_read, "rows_kept": rows_kept, "rows_removed": rows_read - rows_kept}


def require_columns(df: DataFrame, columns, table: str = "table") -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table}: required columns missing: {missing}")


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip surrounding white space in every string column; empty becomes null."""
    return df.select(*[
        clean_string(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def drop_incomplete(df: DataFrame, keys=None, policy: str = "any") -> DataFrame:
    """Drop rows with a null in any column (``'any'``) or in a key column (``'required'``)."""
    cols = df.columns if policy == "any" else list(keys or [])
    if not cols:
        return df
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def stage(df: DataFrame, keys, table: str = "table", policy: str = "any") -> StagedTable:
    """Stage a raw table: check keys, trim strings, drop incomplete rows, de-duplicate."""
    require_columns(df, keys, table)
    read, kept = Observation(f"{table}_read"), Observation(f"{table}_kept")
    counted = df.observe(read, F.count(F.lit(1)).alias("rows"))
    staged = drop_incomplete(trim_strings(counted), keys, policy).dropDuplicates()
    return StagedTable(staged.observe(kept, F.count(F.lit(1)).alias("rows")), read, kept)
