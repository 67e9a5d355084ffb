"""The language model: gradients, probabilities that sum to one, the counts against plain Python, and what it learns."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlake.llm import language_model as lm


def made_up(n, seed=1):
    """Texts in which each word calls for the next one, with some words that occur once."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        at, words = rng.randrange(30), []
        for _ in range(rng.choice([0, 3, 40, 200])):
            at = (at * 7 + rng.choice([1, 2])) % 30
            words.append(f"W{at}" if rng.random() < 0.95 else f"rare{rng.randrange(10**6)}")
        rows.append((i, " ".join(words)))
    return [*rows, (n, None), (n + 1, "")]


def test_scores_against_plain_counts(spark):
    rows = made_up(1500)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    out = {r["row"]["doc_id"]: r for r in lm.score_texts(df, F.col("doc_id") % 10 != 0).collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for i, t in rows}
    seen = Counter(w for i, ws in tokens.items() if i % 10 for w in ws)
    total, held_out = sum(seen.values()), [0.0, 0.0]
    for i, words in tokens.items():
        r = out[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(seen[w] > 0 for w in words), total)
        assert math.isclose(r["base_score"], sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in words), rel_tol=1e-9)
        if i % 10 == 0:
            held_out = [held_out[0] + r["base_score"], held_out[1] + r["score"]]
    assert held_out[1] > 0.95 * held_out[0] and len(out) == len(rows)


def vocabulary():
    return lm.Vocabulary(np.arange(1, 50, dtype=np.uint64), np.arange(1, 50), np.arange(1, 50), 2000, 60)


def test_gradients_and_sums():
    rng, p = np.random.default_rng(0), {k: v.astype(np.float64) for k, v in lm.new_params(vocabulary()).items()}
    states = rng.normal(size=(1, lm.SIZE)).repeat(lm.CLASSES * lm.CLASS_SIZE, 0)
    assert math.isclose(np.exp(lm.log_likelihood(p, states, np.arange(len(states)))[0]).sum(), 1, rel_tol=1e-6)
    inputs, targets = rng.integers(0, 90, (5, 3)), rng.integers(0, 90, (5, 3))
    there, h = np.ones((5, 3, 1)), rng.normal(size=(3, lm.SIZE))
    there[3:, 0] = 0
    loss = lambda: lm.learn_window(p, inputs, targets, there, h)[0]
    for name, grad in lm.learn_window(p, inputs, targets, there, h)[1].items():
        at = np.unravel_index(np.argmax(np.abs(grad)), grad.shape)
        old = p[name][at]
        p[name][at] = old + 1e-4
        up = loss()
        p[name][at] = old - 1e-4
        slope = (up - loss()) / 2e-4
        p[name][at] = old
        assert math.isclose(slope, grad[at], rel_tol=0.02, abs_tol=1e-5), name


def test_every_token_is_learnt_from_equally_often():
    for length in (1, 64, 65, 100, 300):
        stretches = lm.stretches_of(7, 7 + length)
        assert Counter(i for a, b in stretches for i in range(a, b)) == {i: 1 for i in range(7, 7 + length)}
        assert all(b - a <= lm.STRETCH for a, b in stretches)


def test_long_and_short_documents_read_alike():
    rng, p = np.random.default_rng(0), lm.new_params(vocabulary())
    texts = [rng.integers(0, 50, n) for n in (1, 700, 3, 64, 65, 1)]
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    together = lm.read_documents(p, np.concatenate(texts), bounds)
    alone = [lm.read_documents(p, t, np.array([0, len(t)]))[0] for t in texts]
    assert np.allclose(together, alone, rtol=1e-4)


def test_empty_table(spark):
    assert lm.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0


@pytest.mark.parametrize("head", [1, 40, 700, 5000])
def test_vocabulary_holds_the_most_frequent_words(spark, head):
    rng = np.random.default_rng(3)
    words = [(int(w), int(n)) for w, n in zip(rng.integers(-2**63, 2**63 - 1, 3000), np.maximum(1, 50000 // np.arange(1, 3001) ** 1.3))]
    got = lm.read_vocabulary(spark.createDataFrame(words, "word bigint, n bigint").repartition(7), head)
    want = sorted(words, key=lambda x: (-x[1], x[0]))[:head]
    assert set(got.words.view(np.int64).tolist()) == {w for w, _ in want}
    assert (got.total, got.distinct) == (sum(n for _, n in words), 3000)
