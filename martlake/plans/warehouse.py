"""Warehouse tables: creation, incremental append-only loads, counts and key checks.

Tables are Parquet folders under one warehouse root. A load never updates a
row: dimension rows whose natural id is already stored keep their stored
surrogate key, new ones are numbered after the stored maximum in dimension
order, the batch's fact keys are remapped to the stored keys, and a fact row
is appended only when its (order_id, order_id_item) key is not stored yet.
Dimensions are loaded before the fact and every insert is an anti-join
against what is stored, so re-running a failed or finished load adds nothing.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators.keys import dense_keys
from martlake.schemas import STAR_TABLES
from martlake.session import checkpoint_root, materialize
from martlake.sources.snapshots import complete_runs, exists, list_dir, new_run_id, write_snapshot

log = logging.getLogger(__name__)

# Surrogate key, natural id columns and sort order of each dimension.
DIMENSIONS = {
    "dim_customer": ("customer_key", ["customer_id"],
                     ["customer_id", "customer_unique_id", "customer_city", "customer_state"]),
    "dim_seller": ("seller_key", ["seller_id"], ["seller_id", "seller_city", "seller_state"]),
    "dim_product": ("product_key", ["product_id"],
                    ["product_id", "product_category_name", "product_weight_g", "product_volume_cm3",
                     "product_photos_qty"]),
    "dim_order_info": ("order_info_key", ["order_status", "payment_type", "max_payment_installments",
                                          "is_late_delivery"],
                       ["order_status", "payment_type", "max_payment_installments", "is_late_delivery"]),
    "dim_date": ("date_key", ["date_key"], ["date_key"]),
}
FACT_KEY = ["order_id", "order_id_item"]
FACT_REFERENCES = {"date_key": "dim_date", "customer_key": "dim_customer", "product_key": "dim_product",
                   "seller_key": "dim_seller", "order_info_key": "dim_order_info"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def create_warehouse(spark: SparkSession, root: str, schemas: dict) -> None:
    """Create each table that has no data file yet, empty and with the given schema; nothing is ever overwritten."""
    for name in STAR_TABLES:
        path = table_path(root, name)
        if not (exists(spark, path) and any(e["name"].endswith(".parquet") for e in list_dir(spark, path))):
            spark.createDataFrame([], schemas[name]).write.mode("append").parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the warehouse; of one that is replaced as a whole, the newest complete version."""
    runs = complete_runs(spark, root, name)
    return spark.read.parquet(runs[-1] if runs else table_path(root, name))


def replace_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Saves ``df`` as the new version of a table and returns it read back.

    The version before stays in use until this one is complete, and its files stay for
    those still reading them. Later jobs of the session, or of all sessions that share a
    catalog, read the table by its name alone: ``spark.table(name)``.
    """
    spark = df.sparkSession
    path = write_snapshot(df, root, name, new_run_id())
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")
    return spark.read.parquet(path)


def _load_dimension(spark, root, name, batch: DataFrame):
    """Append new natural ids with keys after the stored maximum; return (inserted, key map)."""
    key, natural, order = DIMENSIONS[name]
    stored = read_table(spark, root, name)
    if key == natural[0]:
        new_rows = materialize(batch.join(stored.select(key), key, "left_anti"), "load")
        mapping = batch.select(F.col(key).alias("_batch_key"), F.col(key).alias("_stored_key"))
    else:
        known = stored.select(*[F.col(c).alias(f"_s_{c}") for c in natural], F.col(key).alias("_stored_key"))
        cond = reduce(lambda a, b: a & b, [batch[c].eqNullSafe(known[f"_s_{c}"]) for c in natural])
        matched = batch.join(known, cond, "inner").select(F.col(key).alias("_batch_key"), "_stored_key")
        fresh = batch.join(known, cond, "left_anti").drop(key)
        top = stored.select(F.coalesce(F.max(key), F.lit(0))).first()[0]
        numbered = dense_keys(fresh, order, key)
        new_rows = materialize(numbered.withColumn(key, F.col(key) + F.lit(int(top))).select(*stored.columns), "load")
        new_keyed = new_rows.select(*[F.col(c).alias(f"_n_{c}") for c in natural], F.col(key).alias("_stored_key"))
        cond_new = reduce(lambda a, b: a & b, [batch[c].eqNullSafe(new_keyed[f"_n_{c}"]) for c in natural])
        fresh_map = batch.join(new_keyed, cond_new, "inner").select(F.col(key).alias("_batch_key"), "_stored_key")
        mapping = matched.unionByName(fresh_map)
    # The key map reads the stored table, so it is fixed before that table grows.
    mapping = materialize(mapping, "key_map")
    new_rows.select(*stored.columns).write.mode("append").parquet(table_path(root, name))
    return new_rows.count(), mapping


def load_star(spark: SparkSession, root: str, star: dict[str, DataFrame]) -> DataFrame:
    """Append one star batch to the warehouse; one row per table with before/inserted/after counts."""
    checkpoint_root(spark)
    create_warehouse(spark, root, {n: df.schema for n, df in star.items()})
    before = {n: read_table(spark, root, n).count() for n in STAR_TABLES}
    inserted, maps = {}, {}
    for name in DIMENSIONS:
        inserted[name], maps[name] = _load_dimension(spark, root, name, star[name])
        log.info("loaded %s: %d new rows", name, inserted[name])
    fact = star["fact_sales"]
    for col, dim in FACT_REFERENCES.items():
        m = maps[dim].withColumnRenamed("_batch_key", col)
        fact = fact.join(m, col, "left").drop(col).withColumnRenamed("_stored_key", col)
    fact = fact.select(*star["fact_sales"].columns)
    stored_keys = read_table(spark, root, "fact_sales").select(*FACT_KEY).distinct()
    new_facts = materialize(fact.join(stored_keys, FACT_KEY, "left_anti"), "load")
    new_facts.write.mode("append").parquet(table_path(root, "fact_sales"))
    inserted["fact_sales"] = new_facts.count()
    log.info("loaded fact_sales: %d new rows", inserted["fact_sales"])
    rows = [(n, before[n], inserted[n], read_table(spark, root, n).count()) for n in STAR_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_inserted long, rows_after long")


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every table found by listing the warehouse folder."""
    names = sorted(e["name"] for e in list_dir(spark, root)
                   if e["is_dir"] and not e["name"].startswith(("_", ".")))
    parts = [read_table(spark, root, n).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table_name"), "rows") for n in names]
    if not parts:
        return spark.createDataFrame([], "table_name string, rows long")
    return reduce(lambda a, b: a.unionByName(b), parts)


def foreign_key_check(star: dict[str, DataFrame]) -> DataFrame:
    """Per fact key column: rows where it is null and rows pointing at no dimension row.

    The fact is reduced to the number of rows of each key value in one pass; only
    these counts meet the dimensions.
    """
    keys = F.explode(F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).cast("long").alias("key")) for c in FACT_REFERENCES]))
    used = materialize(star["fact_sales"].select(keys.alias("k")).groupBy("k.key_column", "k.key").agg(F.count(F.lit(1)).alias("rows")), "used_keys")
    known = reduce(DataFrame.unionByName, [star[dim].select(F.lit(c).alias("key_column"), F.col(DIMENSIONS[dim][0]).cast("long").alias("key"), F.lit(True).alias("known")).distinct()
                                           for c, dim in FACT_REFERENCES.items()])
    rows = lambda which: F.coalesce(F.sum(F.when(which, F.col("rows"))), F.lit(0)).cast("long")
    found = used.join(known, ["key_column", "key"], "left").groupBy("key_column").agg(
        rows(F.col("key").isNull()).alias("null_rows"), rows(F.col("key").isNotNull() & F.col("known").isNull()).alias("dangling_rows"))
    columns = star["fact_sales"].sparkSession.createDataFrame([(c,) for c in FACT_REFERENCES], "key_column string")
    return columns.join(found, "key_column", "left").na.fill(0)
