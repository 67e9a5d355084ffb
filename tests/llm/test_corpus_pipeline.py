"""The stages from raw documents to token ids, each on what the one before has kept."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_take_effect(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    # Made up for this test: an exact copy, an address, and rows without text or any value.
    text = docs.where("length(text) > 400").orderBy("doc_id").first()["text"]
    odd = spark.createDataFrame([(900_001, text, "en", "a", 1), (900_002, text, "en", "a", 1), (900_003, text[::-1] + " me@example.org", "en", None, 1),
                                 (900_004, None, None, None, None), (900_005, "", "en", "a", 0), (None, None, None, None, None)], docs.schema)
    docs, ids = docs.unionByName(odd), {}
    for name, stage in corpus_pipeline.STAGES[1:4]:
        after = stage(spark, docs, sf_small)
        assert after.columns == docs.columns
        docs = corpus_pipeline.materialize(after, name)
        ids[name] = [r["doc_id"] for r in docs.collect()]
    assert not {900_001, 900_002} & set(ids["near_duplicates"]) and {900_003, 900_004, 900_005, None} <= set(ids["near_duplicates"])
    assert docs.where(F.col("text").contains("me@example.org")).count() == 0 and docs.where("doc_id = 900003 and text like '%<email>'").count() == 1
    tokens = corpus_pipeline.STAGES[4][1](spark, docs, sf_small)
    assert tokens.count() == docs.count() and tokens.where("n_tokens = 1").count() >= 3
    good = corpus_pipeline.STAGES[0][1](spark, spark.read.parquet(f"{sf_small}/documents.parquet"), sf_small)
    assert good.columns == docs.columns and corpus_pipeline.STAGES[0][1](spark, docs.limit(0), sf_small).count() == 0
