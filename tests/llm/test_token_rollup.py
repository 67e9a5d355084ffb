"""Token totals after inserts, deletes, recounts and repeated commits, against recounts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from martlake.llm import token_rollup as tr

DOCS = "text string, source string, lang string, tokens string"


def recount(counted):
    return sorted(map(tuple, counted.groupBy(*tr.GROUP).agg(F.count("*"), F.sum("tokens"), F.sum("characters")).collect()), key=repr)


def now(spark, path):
    return sorted(map(tuple, tr.totals(spark, path).collect()), key=repr)


def test_changes_equal_a_recount(spark, tmp_path):
    path = str(tmp_path)
    first = tr.count_tokens(spark.createDataFrame([("a b", "s", "en", "x"), ("a b", "s", "en", "x"), (None, None, None, None), ("Größe 🎉", "t", "de", "")], DOCS))
    assert tr.commit_batch(spark, path, "1", tr.inserts(first)) and now(spark, path) == recount(first)
    assert not tr.commit_batch(spark, path, "1", tr.inserts(first)) and now(spark, path) == recount(first)
    new = tr.count_tokens(spark.createDataFrame([("a much longer text", "s", "fr", "")], DOCS))
    changes = tr.revisions(first.where("source = 't'"), new).unionByName(tr.deletes(first.where("source is null")))
    assert tr.commit_batch(spark, path, "2", changes)
    assert now(spark, path) == recount(first.where("source = 's'").unionByName(new))


def test_unfinished_and_double_attempts_do_not_count(spark, tmp_path):
    path = str(tmp_path)
    docs = tr.count_tokens(spark.createDataFrame([("a b", "s", "en", "")], DOCS))
    tr.commit_batch(spark, path, "1", tr.inserts(docs))
    sums = spark.read.parquet(f"{path}/sums").collect()
    again = spark.createDataFrame(sums, tr._SUMS_SCHEMA)
    again.withColumn("attempt", F.lit("died")).write.mode("append").parquet(f"{path}/sums")
    again.withColumn("attempt", F.lit("late")).write.mode("append").parquet(f"{path}/sums")
    spark.sql("select '1' batch, 'late' attempt, current_timestamp() committed_at").write.mode("append").parquet(f"{path}/commits")
    assert now(spark, path) == recount(docs)


def test_a_history_of_batches_ends_in_the_totals_of_all(spark, tmp_path):
    rows = [(f"text number {i} " * (i % 5), f"s{i % 3}", "en") for i in range(200)] + [("twice", "s", None)] * 2 + [(None, None, None), ("", "s", "de")]
    docs = spark.createDataFrame(rows, "text string, source string, lang string")
    tr.load_history(spark, str(tmp_path), docs)
    assert now(spark, str(tmp_path)) == recount(tr.count_tokens(docs))
    sums = spark.read.parquet(f"{tmp_path}/sums")
    assert sums.select("batch").distinct().count() == 3 and sums.select("attempt").distinct().count() == 3
    assert sums.where("documents < 0 and tokens < 0").count() > 0


def test_empty_table(spark, tmp_path):
    none = tr.count_tokens(spark.createDataFrame([], DOCS))
    assert tr.commit_batch(spark, str(tmp_path), "1", tr.inserts(none)) and now(spark, str(tmp_path)) == []


def test_very_long_gaps():
    """Gaps that the pattern still takes count the same; longer ones do not crash."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        encoding = tr._encoding("gaps", f.read())
    text = "x" + " " * 150_000 + "y z" + "\n" * 120_000
    assert tr.number_of_tokens(encoding, text) == len(encoding.encode_ordinary(text))
    assert tr.number_of_tokens(encoding, "a" + " " * 2_000_000 + "b") > 2
