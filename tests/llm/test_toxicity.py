"""The recurrent network: gradients against differences, held-out accuracy on made-up insults, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from martlake.llm import toxicity as tx


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    p = {k: v.astype(np.float64) for k, v in tx.new_params(3).items()}
    x, there = rng.normal(size=(6, 3, tx.SIZE)), np.ones((6, 3, 1))
    there[4:, 1] = 0
    y = np.array([1.0, 0.0, 1.0])

    def loss():
        z, _ = tx.window_logits(p, np.stack([x @ p["input"][d] + p["gate"][d] for d in (0, 1)]), there)
        return np.mean(np.log1p(np.exp(-z * (2 * y - 1))))

    grads, dx = tx.gradients(p, x, there, y)
    for name, values, grad in [*((k, p[k], g) for k, g in grads.items()), ("x", x, dx)]:
        for i in rng.choice(values.size, min(6, values.size), replace=False):
            at = np.unravel_index(i, values.shape)
            old = values[at]
            values[at] = old + 1e-3
            up = loss()
            values[at] = old - 1e-3
            slope = (up - loss()) / 2e-3
            values[at] = old
            assert abs(slope - grad[at]) < 1e-4 + 0.01 * abs(slope), (name, at)


def test_windows_cover_every_word():
    rows, starts = tx.window_starts(np.arange(200))
    for n in range(200):
        own = starts[rows == n]
        assert set(range(n)) == {i for s in own for i in range(s, s + tx.WINDOW) if i < n} and len(own) == (n > 0) + max(0, -(-(n - 32) // 16))


def made_up(n, seed):
    """Texts in which made-up stems with endings never seen before mark the toxic ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("adeinorst") for _ in range(rng.randrange(2, 8)))
    rows, truth = [], []
    for i in range(n):
        words = [word() for _ in range(rng.randrange(1, 150))]
        if i % 4 == 0:
            for _ in range(2):
                words.insert(rng.randrange(len(words) + 1), rng.choice(["gromby", "flizzu"]) + word() + ",")
        rows.append((i, " ".join(words)))
        truth.append((i, int(i % 4 == 0)))
    return rows, truth


def test_unseen_forms_are_found(spark):
    rows, truth = made_up(1500, 1)
    params = tx.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(truth, "doc_id long, toxic int"))
    fresh, truth = made_up(400, 2)
    scored = tx.score_toxicity(spark.createDataFrame(fresh, "doc_id long, text string"), params).collect()
    assert np.mean([(r["score"] >= 0.5) == truth[r["doc_id"]][1] for r in scored]) > 0.95


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, None, 1), (1, "", 1), (1, "", 1), (2, "...", 1), (3, "a " * 50_000, 1)], "doc_id long, text string, score int")
    params = tx.fit_toxicity(df, spark.createDataFrame([], "doc_id long, toxic int"))
    scores = [r["score"] for r in tx.score_toxicity(df, params).collect()]
    assert len(set(scores[:4])) == 1 and all(0 <= s <= 1 for s in scores)
    assert tx.score_toxicity(df.limit(0), params).count() == 0


def test_scores_do_not_depend_on_the_batch():
    p = tx.new_params()
    texts = [r[1] for r in made_up(20, 3)[0]]
    alone = np.concatenate([tx.text_logits(p, pa.array([t]))[0] for t in texts])
    assert np.allclose(alone, tx.text_logits(p, pa.array(texts))[0], atol=1e-5)
