"""Phrases against SQL over the given documents and over made-up odd rows."""

from __future__ import annotations

import duckdb

from martlake.llm import collocations


def plain(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet{'/*.parquet' if 'made' in folder else ''}')")
    return sorted(con.sql(collocations.CORPUS_COLLOCATIONS_SQL).fetchall())


def test_given_documents(spark, sf_small):
    found = collocations.corpus_collocations(spark, sf_small)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain(sf_small) != []


def test_odd_rows(spark, tmp_path):
    rows = [(None, "en"), ("", "en"), (" \t\n", None), ("a b. c", "fr")] + [("New York is new york! É a\x00b\tc", None)] * 12
    rows += [("red green blue\x0bred green", "en"), ("big Red green blue, red", "en")] * 7 + [("z " * 500, "en"), ("one two " * 30, "en"), ("x" * 100_000, "de")]
    folder = f"{tmp_path}/made"
    spark.createDataFrame(rows, "text string, lang string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    found = sorted(map(tuple, collocations.corpus_collocations(spark, folder).collect()))
    assert found == plain(folder) and {r[0] for r in found} == {"en", "und"}
    assert ("en", "z z z") in {(r[0], r[2]) for r in found}


def test_longer_phrases_and_clashing_columns(spark):
    df = spark.createDataFrame([("a b c d e", 1)] * 10 + [("a b", 2)] * 30, "text string, count int").withColumnRenamed("count", "lang")
    found = collocations.find_collocations(df.withColumn("lang", df["lang"].cast("string")), most_words=5)
    assert {(r["lang"], r["phrase"], r["a"]) for r in found.collect()} == {("1", "a b c d e", 10), ("2", "a b", 30)}
    assert collocations.find_collocations(df.limit(0).withColumn("lang", df["lang"].cast("string"))).count() == 0
