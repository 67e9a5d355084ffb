"""Quality scores from a logistic regression over hashed word n-grams.

Features are single words, pairs of words, and the same of word shapes (how a
word begins and ends: letter case, digits, symbols), each hashed to a fixed
number of slots. Weights are learnt one document at a time by follow-the-
regularised-leader updates, which leave most slots at exactly 0. A score is then
a sparse dot product: the sum of the weights at a text's slots.

A null or empty text has no features; its score is that of the bias alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.arrays import Words, add_fields, chunks, join_runs, mix, split_words
from martlake.llm.labels import fit_in_one_task, fold, labelled_sample

SLOTS = 1 << 18
SAMPLE_ROWS = 8_000
EPOCHS = 2
KEEP_SCORE = 0.7

# Bytes by kind: lower case, upper case, digits, beyond ASCII; every symbol is its own kind.
_KINDS = np.arange(256, dtype=np.uint64)
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[128:] = 1, 2, 3, 1


def _shapes(words: Words) -> np.ndarray:
    """A hash of each word's first, second last and last kind of byte."""
    if not len(words.starts):
        return words.hashes
    at = lambda i: _KINDS[words.data[i]]
    last = words.ends - 1
    return mix(at(words.starts) << np.uint64(16) | at(np.maximum(last - 1, words.starts)) << np.uint64(8) | at(last))


def slots_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of a few texts, and the row of each."""
    words = split_words(column, lower=False)
    shapes = Words(_shapes(words), words.starts, words.ends, words.bounds, words.data)
    found = [join_runs(w, n) for w in (words, shapes) for n in (1, 2)]
    slots = np.concatenate([mix(h + np.uint64(i)) % np.uint64(SLOTS) for i, (h, _) in enumerate(found)])
    return slots.astype(np.int64), np.concatenate([rows for _, rows in found])


def fit_ftrl(table: pa.Table, alpha: float = 0.2, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1, epochs: int = EPOCHS) -> bytes:
    """Weights of all slots and, last, the bias. Features of a text weigh one over the root of their number."""
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)
    rows = []
    for batch in table.to_batches():
        done = 0
        for part in chunks(batch["text"]):
            slots, row = slots_of(part)
            slots = slots[np.argsort(row, kind="stable")]
            stops = np.cumsum(np.bincount(row, minlength=len(part)))
            for start, stop, y in zip([0, *stops], stops, batch["label"].slice(done, len(part)).to_pylist()):
                own, count = np.unique(slots[start:stop], return_counts=True)
                rows.append((np.append(own, SLOTS).astype(np.int32), np.append(count / max(1, stop - start) ** 0.5, 1.0).astype(np.float32), y))
            done += len(part)
    for _ in range(epochs):
        for i, x, y in rows:
            zi, ni = z[i], n[i]
            wi = np.where(np.abs(zi) <= l1, 0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2))
            g = (1 / (1 + np.exp(-np.clip(wi @ x, -30, 30))) - y) * x
            z[i] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * wi
            n[i] = ni + g * g
    w = np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))
    return w.astype(np.float32).tobytes()


def scores_of(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    slots, row = slots_of(column)
    sums = np.bincount(row, weights[slots], minlength=len(column))
    logit = weights[SLOTS] + sums / np.sqrt(np.maximum(1, np.bincount(row, minlength=len(column))))
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit_quality(documents: DataFrame, labels: DataFrame, learn: Column | None = None, most: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights learnt from at most ``most`` label rows; all 0, hence scores of one half, where none has a text."""
    found = fit_in_one_task(labelled_sample(documents, labels, "quality", learn, most), fit_ftrl)
    return np.frombuffer(found, np.float32) if found else np.zeros(SLOTS + 1, np.float32)


def score_quality(df: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """Adds ``score`` between 0 and 1, higher for better texts; a column of that name is replaced."""
    shared = df.sparkSession.sparkContext.broadcast(weights)

    def score(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(scores_of(part, shared.value) for part in chunks(column))]))

    return add_fields(df, F.struct(F.arrow_udf(score, "double")(F.col(text)).alias("score")), ["score"])


def keep_good(df: DataFrame, weights: np.ndarray, least: float = KEEP_SCORE, text: str = "text") -> DataFrame:
    """The rows whose text scores ``least`` or more, with their own columns."""
    wide = df.select(F.struct("*").alias("_row"), F.col(text).alias("_text"))
    return score_quality(wide, weights, "_text").where(F.col("score") >= least).select("_row.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the documents is held out from learning."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    weights = fit_quality(docs, labels, fold("doc_id", 4) != 2)
    return score_quality(docs, weights).select(
        "doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
