"""Toxicity scores from a small bidirectional gated recurrent network, in NumPy.

A word enters as the sum of a word vector and the mean vector of its character
runs, so that unseen forms of a known stem are recognised. Two gated recurrent
passes read a window of words from either end, attention pools their states, and
a logistic unit scores the window. Windows overlap by half and cover the whole
text; a text is as toxic as its worst window.

Labels belong to texts, not windows. In training, the window that scores highest
now stands for its text, which leads the network to the words that matter.

A null or empty text has no window; its score is that of the bias alone.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import recurrent
from martlake.llm.arrays import LETTERS_AND_DIGITS, Words, add_fields, chunks, mix, split_words
from martlake.llm.labels import fit_in_one_task, fold, labelled_sample

WINDOW = 32
STRIDE = WINDOW // 2
SLOTS = 1 << 14
SIZE = 16
HIDDEN = 8
RUN = 4
SAMPLE_ROWS = 8_000
STEPS = 400
BATCH = 64

Params = dict[str, np.ndarray]


def new_params(seed: int = 7) -> Params:
    rng = np.random.default_rng(seed)
    draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
    return {"word": np.zeros((SLOTS + 1, SIZE), np.float32), "char": draw(0.1, SLOTS, SIZE), "input": draw(0.25, 2, SIZE, 3 * HIDDEN), "gate": np.zeros((2, 3 * HIDDEN), np.float32),
            "state": draw(0.3, 2, HIDDEN, 3 * HIDDEN), "attention": draw(0.1, 2 * HIDDEN), "out": draw(0.3, 2 * HIDDEN), "bias": np.full(1, -1.0, np.float32)}


def dump(params: Params) -> bytes:
    out = io.BytesIO()
    np.savez(out, **params)
    return out.getvalue()


def load(data: bytes) -> Params:
    with np.load(io.BytesIO(data)) as found:
        return dict(found)


def character_runs(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all runs of ``RUN`` bytes of some words, marked at both ends, and where each word's runs begin."""
    lengths = (words.ends - words.starts)[which]
    padded = np.maximum(lengths + 2, RUN)
    begins = np.cumsum(padded) - padded
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    flat = np.zeros(padded.sum() + RUN, np.uint64)
    letters = words.data[np.repeat(words.starts[which], lengths) + within]
    flat[np.repeat(begins, lengths) + 1 + within] = np.where((letters >= 65) & (letters <= 90), letters + 32, letters)
    code = flat[:len(flat) - RUN]
    for i in range(1, RUN):
        code = code << np.uint64(8) | flat[i:len(flat) - RUN + i]
    counts = padded - RUN + 1
    firsts = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) - np.repeat(firsts, counts) + np.repeat(begins, counts)
    return (mix(code[at]) % np.uint64(SLOTS)).astype(np.int64), firsts


def read_texts(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of some texts, the distinct ones' first positions, and for each word its place among the distinct ones; then slots."""
    words = split_words(column, inside=LETTERS_AND_DIGITS)
    _, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
    return words, first, place, (words.hashes[first] % np.uint64(SLOTS)).astype(np.int64)


def window_starts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For texts of so many words: the text of each window, and its first word within the text."""
    number = np.where(counts > 0, np.maximum(0, -(-(counts - WINDOW) // STRIDE)) + 1, 0)
    rows = np.repeat(np.arange(len(counts)), number)
    return rows, (np.arange(len(rows)) - np.repeat(np.cumsum(number) - number, number)) * STRIDE


def window_logits(p: Params, projected: np.ndarray, there: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
    """Logits of windows. projected: (2, steps, windows, 3 * HIDDEN); there: (steps, windows, 1), 0 beyond a text's end."""
    ahead, saved_ahead = recurrent.run(projected[0], there, p["state"][0], keep)
    back, saved_back = recurrent.run(projected[1][::-1], there[::-1], p["state"][1], keep)
    states = np.concatenate([ahead, back[::-1]], 2)
    weight = np.exp(np.clip(states @ p["attention"], -30, 30)) * there[:, :, 0]
    weight /= np.maximum(weight.sum(0), 1e-9)
    pooled = np.einsum("tb,tbh->bh", weight, states)
    return pooled @ p["out"] + p["bias"][0], (states, weight, pooled, saved_ahead, saved_back)


def gradients(p: Params, x: np.ndarray, there: np.ndarray, y: np.ndarray) -> tuple[Params, np.ndarray]:
    """Gradients of the mean logistic loss for the dense weights and for the word inputs x of shape (steps, windows, SIZE)."""
    projected = np.stack([x @ p["input"][d] + p["gate"][d] for d in (0, 1)])
    logits, (states, weight, pooled, ahead, back) = window_logits(p, projected, there, keep=True)
    d = ((recurrent.sigmoid(logits) - y) / len(y)).astype(np.float32)
    dpooled = d[:, None] * p["out"]
    inner = np.einsum("bh,tbh->tb", dpooled, states)
    dscore = weight * (inner - (weight * inner).sum(0))
    dstates = weight[:, :, None] * dpooled + dscore[:, :, None] * p["attention"]
    g = {"out": pooled.T @ d, "bias": d.sum(keepdims=True), "attention": np.einsum("tb,tbh->h", dscore, states)}
    dx0, du0 = recurrent.run_back(dstates[:, :, :HIDDEN], there, p["state"][0], ahead)
    dx1, du1 = recurrent.run_back(dstates[::-1, :, HIDDEN:], there[::-1], p["state"][1], back)
    dprojected = np.stack([dx0, dx1[::-1]])
    g |= {"state": np.stack([du0, du1]), "gate": dprojected.sum((1, 2)), "input": np.einsum("tbe,dtbk->dek", x, dprojected)}
    return g, np.einsum("dtbk,dek->tbe", dprojected, p["input"])


def _vectors(p: Params, slots: np.ndarray, runs: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Input vectors of distinct words."""
    counts = np.diff(np.append(firsts, len(runs)))
    return p["word"][slots] + np.add.reduceat(p["char"][runs], firsts) / counts[:, None].astype(np.float32)


def text_logits(p: Params, column: pa.Array) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Each text's highest window logit, that window's first word in the batch (-1: none), and what the batch consists of."""
    words, first, place, slots = read_texts(column)
    best, where = np.full(len(column), p["bias"][0]), np.full(len(column), -1)
    runs, firsts = character_runs(words, first)
    read = words, first, place, slots, runs, firsts
    if not len(place):
        return best, where, read
    vectors = _vectors(p, slots, runs, firsts)
    table = np.stack([np.concatenate([vectors @ p["input"][d] + p["gate"][d], np.zeros((1, 3 * HIDDEN), np.float32)]) for d in (0, 1)])
    rows, starts = window_starts(words.counts)
    starts = starts + words.bounds[:-1][rows]
    logits = np.empty(len(rows), np.float32)
    for i in range(0, len(rows), 4096):
        at = starts[i:i + 4096] + np.arange(WINDOW)[:, None]
        inside = at < words.bounds[1:][rows[i:i + 4096]]
        at = np.where(inside, place[np.minimum(at, len(place) - 1)], len(first))
        logits[i:i + 4096] = window_logits(p, table[:, at], inside[:, :, None].astype(np.float32))[0]
    order = np.lexsort((logits, rows))
    last = np.flatnonzero(np.append(rows[order][1:] != rows[order][:-1], True))
    best[rows[order][last]], where[rows[order][last]] = logits[order][last], starts[order][last]
    return best, where, read


def fit_network(table: pa.Table, steps: int = STEPS, rate: float = 0.05, seed: int = 7) -> bytes:
    """Learns from ``steps`` batches of texts, however often that repeats them; step sizes shrink with each weight's past gradients."""
    p, rng = new_params(seed), np.random.default_rng(seed)
    past = {k: np.full_like(v, 1e-6) for k, v in p.items()}
    texts, labels = table["text"].combine_chunks(), table["label"].to_numpy().astype(np.float32)

    def step(name: str, grad: np.ndarray, at=slice(None)) -> None:
        past[name][at] += grad * grad
        p[name][at] -= rate * grad / np.sqrt(past[name][at])

    order = np.concatenate([rng.permutation(len(texts)) for _ in range(-(-steps * BATCH // len(texts)))])
    for rows in order[:steps * BATCH].reshape(steps, BATCH):
        _, where, (words, first, place, slots, runs, firsts) = text_logits(p, texts.take(pa.array(rows)))
        has = np.flatnonzero(where >= 0)
        if not len(has):
            continue
        at = where[has] + np.arange(WINDOW)[:, None]
        inside = at < words.bounds[1:][has]
        at = place[np.minimum(at, len(place) - 1)]
        slots = np.where(rng.random(len(slots)) < 0.5, SLOTS, slots)  # words as if unknown, so that characters carry their share
        g, dx = gradients(p, _vectors(p, slots, runs, firsts)[at], inside[:, :, None].astype(np.float32), labels[rows][has])
        used, back = np.unique(at[inside], return_inverse=True)
        dword = np.stack([np.bincount(back, dx[inside][:, k], len(used)) for k in range(SIZE)], 1)
        ends = np.append(firsts, len(runs))
        counts = (ends[1:] - ends[:-1])[used]
        own = np.repeat(firsts[used], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        dchar = np.repeat(dword / counts[:, None], counts, 0)
        for name, target, grad in (("word", slots[used], dword), ("char", runs[own], dchar)):
            target, back = np.unique(target, return_inverse=True)
            step(name, np.stack([np.bincount(back, grad[:, k], len(target)) for k in range(SIZE)], 1).astype(np.float32), target)
        for name, grad in g.items():
            step(name, grad)
    return dump(p)


def fit_toxicity(documents: DataFrame, labels: DataFrame, learn: Column | None = None, most: int = SAMPLE_ROWS) -> Params:
    """A network learnt from at most ``most`` label rows; untrained where none has a text."""
    found = fit_in_one_task(labelled_sample(documents, labels, "toxic", learn, most), fit_network)
    return load(found) if found else new_params()


def score_toxicity(df: DataFrame, params: Params, text: str = "text") -> DataFrame:
    """Adds ``score`` between 0 and 1, higher for toxic texts; a column of that name is replaced."""
    shared = df.sparkSession.sparkContext.broadcast(params)

    def score(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(recurrent.sigmoid(text_logits(shared.value, part)[0].astype(float)) for part in chunks(column))]))

    return add_fields(df, F.struct(F.arrow_udf(score, "double")(F.col(text)).alias("score")), ["score"])


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the documents is held out from learning."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    params = fit_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet"), fold("doc_id", 5) != 0)
    return score_toxicity(docs, params).select(
        "doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
