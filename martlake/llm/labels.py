"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """A fixed fold for each document, from a checksum of its id as text; null ids have none."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, learn: Column | None, most: int) -> DataFrame:
    """Texts and labels (0 or 1) of at most ``most`` label rows.

    The rows are drawn from the label table by a hash of the id, so the sample is
    the same on every run, and only its ids meet the texts. Rows without an id,
    text or label are left out, repeated ones count once.
    """
    drawn = (labels.where((F.lit(True) if learn is None else learn) & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .select("doc_id", F.col(label).cast("int").alias("label")).distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most))
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text")
    return texts.join(F.broadcast(drawn), "doc_id").distinct()  # at most ``most`` small rows


def fit_in_one_task(sample: DataFrame, fit: Callable[[pa.Table], bytes]) -> bytes:
    """Runs ``fit`` over a bounded sample in a single task and returns what it has learnt."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([fit(pa.Table.from_batches(rows))], pa.binary())], ["model"])

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text", "label").select("text", "label")
    found = ordered.mapInArrow(run, "model binary").first()
    return bytes(found["model"]) if found else b""
