"""Quality scores: held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from martlake.llm import quality_classifier as qc


def made_up(n, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abdeiknorst") for _ in range(rng.randrange(2, 8)))
    rows = [(i, " ".join(word() + ("" if i % 3 else rng.choice(["***", "%%%"])) for _ in range(rng.randrange(5, 60)))) for i in range(n)]
    return rows, [(i, int(i % 3 > 0)) for i in range(n)]


def test_unseen_words_are_judged_by_their_shape(spark):
    rows, labels = made_up(600, 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([*labels, (1, None), (None, 1), labels[0]], "doc_id long, quality int")
    weights = qc.fit_quality(docs, marks)
    assert np.array_equal(weights, qc.fit_quality(docs.repartition(3), marks))
    fresh, truth = made_up(300, 2)
    scored = qc.score_quality(spark.createDataFrame(fresh, "doc_id long, text string"), weights).collect()
    assert np.mean([(r["score"] >= 0.5) == truth[r["doc_id"]][1] for r in scored]) > 0.97


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, None, 5), (1, "", 5), (1, "", 5), (2, "a" * 3_000_000, None)], "doc_id long, text string, score int")
    weights = qc.fit_quality(df.limit(0), spark.createDataFrame([], "doc_id long, quality int"))
    assert [r["score"] for r in qc.score_quality(df, weights).collect()] == [0.5] * 4
    left = qc.keep_good(df, weights, 0.5)
    assert left.columns == df.columns and left.count() == 4 and qc.keep_good(df, weights, 0.6).count() == 0
