"""Token totals of a corpus, kept current from changes instead of recounts.

A change is a signed row: +1 for a document that arrives, -1 for one that goes; a
recount is the old row with -1 and the new one with +1. Sums of signed rows by
source, language and tokenizer version are additive, so a batch only appends its
own few sums, and the totals are the sums over all batches.

A batch has a name and counts once. Its sums are written under a fresh attempt
number and count only when the attempt is recorded as committed. A job that died
halfway, or two that committed the same batch, change nothing: the first
committed attempt of a batch is the one that is read.

Null sources and languages are groups of their own. A null text has no tokens.
"""

from __future__ import annotations

import base64
import os
import re
import uuid

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.arrays import add_fields, chunks
from martlake.session import materialize, scratch_path

TOKENIZER = "byte_bpe_50k"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# More white space in a row than the pattern can take.
LONG_GAP = re.compile(r"\s{100000,}")

GROUP = ["source", "lang", "tokenizer"]
SUMS = ["documents", "tokens", "characters"]
_SUMS_SCHEMA = "batch string, attempt string, source string, lang string, tokenizer string, documents bigint, tokens bigint, characters bigint"
_COMMITS_SCHEMA = "batch string, attempt string, committed_at timestamp"

_encodings: dict[str, tiktoken.Encoding] = {}


def _encoding(name: str, ranks: bytes) -> tiktoken.Encoding:
    if name not in _encodings:
        pairs = (line.split() for line in ranks.splitlines() if line)
        _encodings[name] = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})
    return _encodings[name]


def number_of_tokens(encoding: tiktoken.Encoding, text: str) -> int:
    """Tokens of a text. A very long gap is one piece of the pattern, less its last character, which may belong to the next word."""
    total = at = 0
    for gap in LONG_GAP.finditer(text):
        end = gap.end() - (gap.end() < len(text))
        total += len(encoding.encode_ordinary(text[at:gap.start()])) + _tokens_of_gap(encoding, text[gap.start():end])
        at = end
    return total + len(encoding.encode_ordinary(text[at:]))


def _tokens_of_gap(encoding: tiktoken.Encoding, gap: str) -> int:
    return len(encoding._encode_single_piece(gap))


def count_tokens(df: DataFrame, text: str = "text", tokenizer: str = TOKENIZER, folder: str | None = None) -> DataFrame:
    """Adds ``tokenizer``, ``tokens`` and ``characters``; columns of the same names are replaced.

    ``folder``, by default TOKENIZER_DIR, holds the rank file ``<tokenizer>.tiktoken``.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{tokenizer}.tiktoken"), "rb") as f:
        ranks = df.sparkSession.sparkContext.broadcast(f.read())

    def count(column: pa.Array) -> pa.Array:
        encoding = _encoding(tokenizer, ranks.value)
        return pa.array([number_of_tokens(encoding, t) if t else 0 for part in chunks(column) for t in part.to_pylist()], pa.int64())

    length = F.coalesce(F.length(text), F.lit(0)).cast("long")
    return add_fields(df, F.struct(F.lit(tokenizer).alias("tokenizer"), F.arrow_udf(count, "bigint")(F.col(text)).alias("tokens"),
                                   length.alias("characters")), ["tokenizer", "tokens", "characters"])


def inserts(counted: DataFrame) -> DataFrame:
    """Changes for documents that arrive."""
    return counted.select(*GROUP, "tokens", "characters", F.lit(1).alias("sign"))


def deletes(counted: DataFrame) -> DataFrame:
    """Changes for documents that go, with the counts they came with."""
    return counted.select(*GROUP, "tokens", "characters", F.lit(-1).alias("sign"))


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes for documents whose text, group or tokenizer is another now."""
    return deletes(old).unionByName(inserts(new))


def open_rollup(spark: SparkSession, path: str) -> None:
    """Makes the two tables of a rollup unless they are there."""
    for name, schema in (("sums", _SUMS_SCHEMA), ("commits", _COMMITS_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/{name}")


def _committed(spark: SparkSession, path: str) -> DataFrame:
    """The first committed attempt of each batch."""
    commits = spark.read.schema(_COMMITS_SCHEMA).parquet(f"{path}/commits")
    return commits.groupBy("batch").agg(F.min(F.struct("committed_at", "attempt"))["attempt"].alias("attempt"))


def commit_batch(spark: SparkSession, path: str, batch: str, changes: DataFrame) -> bool:
    """Adds a batch of changes to the rollup; False, and no work, if it has been committed before."""
    open_rollup(spark, path)
    if _committed(spark, path).where(F.col("batch") == batch).head():
        return False
    attempt = uuid.uuid4().hex
    sums = changes.groupBy(*GROUP).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"),
                                       F.sum(F.col("sign") * F.col("characters")).alias("characters"))
    sums.select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), *GROUP, *SUMS).write.mode("append").parquet(f"{path}/sums")
    spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("committed_at")) \
        .write.mode("append").parquet(f"{path}/commits")
    return True


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents, tokens and characters now, by source, language and tokenizer; groups without documents are left out."""
    sums = spark.read.schema(_SUMS_SCHEMA).parquet(f"{path}/sums")
    return (sums.join(_committed(spark, path), ["batch", "attempt"], "left_semi").groupBy(*GROUP)
            .agg(*[F.sum(c).alias(c) for c in SUMS]).where("documents <> 0 or tokens <> 0 or characters <> 0"))


def load_history(spark: SparkSession, path: str, docs: DataFrame) -> None:
    """Brings a rollup to the totals of ``docs`` the way a living corpus gets there.

    Half of the documents arrive first, a quarter of these as drafts of half their
    length. The other half follows, together with some that are withdrawn later. Then
    the drafts are revised and the withdrawn ones deleted, and that batch is sent twice.
    """
    part = F.pmod(F.xxhash64("text", "source", "lang"), F.lit(8))
    draft = F.col("part") == 0
    halves = F.substring("text", F.lit(1), F.floor(F.length("text") / 2).cast("int"))
    numbered = docs.select("text", "source", "lang", part.alias("part"))
    finals = numbered.withColumn("draft", F.lit(False))
    drafts = numbered.where(draft).withColumn("text", halves).withColumn("draft", F.lit(True))
    counted = materialize(count_tokens(finals.unionByName(drafts)).drop("text"), "token-counts")
    final, early = counted.where("not draft"), counted.where("draft")
    withdrawn = final.where("part = 1")
    changes = revisions(early, final.where(draft)).unionByName(deletes(withdrawn))
    commit_batch(spark, path, "first", inserts(final.where("part between 1 and 3").unionByName(early)))
    commit_batch(spark, path, "second", inserts(final.where("part > 3").unionByName(withdrawn)))
    for _ in range(2):
        commit_batch(spark, path, "changes", changes)


def corpus_token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads all documents into a new rollup, in batches with revisions and deletes, and returns the totals."""
    path = scratch_path(spark, "token-rollup")
    load_history(spark, path, spark.read.parquet(f"{source_dir}/documents.parquet"))
    return totals(spark, path)
