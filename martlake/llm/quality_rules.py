"""Quality rules for documents, judged together with the host they come from.

Each document is measured once: words, symbols, repeated lines and repeated
phrases. It fails if it is too short, repeats its phrases or lines, is full of
symbols, or has words of an unusual mean length. A host's share of failing
documents is then shrunk towards the share of all hosts by a beta prior fitted to
the hosts themselves, so that a host with three documents is not condemned by two
of them. A document is kept if it passes the rules and its host does not fail far
more often than hosts usually do.

Everything is a DataFrame expression. A null or empty text has no words and fails.
Documents without a host form a host of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.arrays import quoted
from martlake.session import materialize

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
MOST_SYMBOLS_PERCENT = 10  # of the number of words
MOST_DUP_LINES = 3  # one line in so many; a short text may well say one of its three lines twice
WORD_LENGTHS = (1.5, 10)  # spelled-out letters are below, lists of numbers are not
MOST_HOST_FAILURES = 0.9
SALTS = 16

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _sorted_runs(words: Column) -> Column:
    """Hashes and positions of all runs of three words, sorted, so that equal runs are neighbours."""
    runs = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("run"), i.alias("at"))))
    return F.sort_array(runs)


def _repeated_starts(sorted_runs: Column) -> Column:
    """Where the runs start that a text has twice or more."""
    def twice(run: Column, i: Column) -> Column:
        same = lambda j: F.coalesce(F.get(sorted_runs, j)["run"] == run["run"], F.lit(False))
        return same(i - 1) | same(i + 1)

    return F.sort_array(F.transform(F.filter(sorted_runs, twice), lambda r: r["at"]))


def _words_covered(starts: Column) -> Column:
    """Each repeated run covers three words, less those that the next one covers."""
    return F.coalesce(F.aggregate(
        F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0).cast("long"))


def measure_texts(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds the measures of each text, ``base_failed`` (length and phrases alone) and ``failed`` (any rule); columns of the same names are replaced."""
    new = {*MEASURES, "failed"}
    kept = [c for c in df.columns if c.lower() not in new]
    body = F.coalesce(quoted(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(F.translate(line, WHITE, "")) > 0)
    # Other columns travel in a struct, where their names cannot clash with the steps.
    row = F.struct(*[quoted(c) for c in kept], F.lit(0)).alias("_row")
    steps = df.select(row, body.alias("_body"), lines.alias("_lines"))
    steps = steps.select("*", F.filter(F.split("_body", r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("_words"))
    steps = steps.select("*", _sorted_runs(F.col("_words")).alias("_runs"))
    steps = steps.select("*", _repeated_starts(F.col("_runs")).alias("_starts"))
    measured = steps.select(
        "_row",
        F.size("_words").cast("long").alias("n_words"),
        _length_without(F.col("_body"), WHITE).cast("long").alias("word_chars"),
        (F.length("_body") - _length_without(F.col("_body"), SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _words_covered(F.col("_starts")).alias("n_repeat_words"),
        F.size("_lines").alias("_n_lines"),
    )
    measured = measured.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                                   | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    shortest, longest = WORD_LENGTHS
    failed = (F.col("base_failed")
              | (100 * F.col("n_symbols") > MOST_SYMBOLS_PERCENT * F.col("n_words"))
              | (MOST_DUP_LINES * F.col("n_dup_lines") > F.col("_n_lines"))
              | ~F.col("word_chars").between(shortest * F.col("n_words"), longest * F.col("n_words")))
    return measured.select(*[F.col("_row")[c].alias(c) for c in kept], *MEASURES, failed.alias("failed"))


def _mean_and_variance(hosts: DataFrame) -> tuple[float, float]:
    """Failure rate of all documents, and how much the hosts' own rates vary beyond what chance alone makes of them."""
    rate = F.col("failed") / F.col("n")
    total = hosts.agg(F.sum("failed").alias("failed"), F.sum("n").alias("n"), F.var_samp(rate).alias("variance"), F.avg(1 / F.col("n")).alias("noise")).first()
    mean = (total["failed"] or 0) / (total["n"] or 1)
    return mean, max((total["variance"] or 0) - mean * (1 - mean) * (total["noise"] or 0), 1e-6)


def host_failure_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by an empirical beta prior.

    The prior has the mean and variance of the hosts' own rates, beyond what chance
    alone makes of them; where hosts do not differ beyond chance it outweighs any host.
    """
    hosts = measured.groupBy(quoted(host).alias("_host")).agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failed"))
    mean, between = _mean_and_variance(hosts)
    weight = max(mean * (1 - mean) / between - 1, 1.0)
    return hosts.withColumn("host_rate", (F.col("failed") + mean * weight) / (F.col("n") + weight))


def host_limit(rates: DataFrame, most_failures: float = MOST_HOST_FAILURES) -> float:
    """The shrunk failure rate above which a host is rejected, ``most_failures`` at most.

    It is far above the usual rate: three standard deviations of the prior, and at
    least half of the way to a host that always fails. What is usual is taken from the
    hosts that mostly pass, if there are any, so that many bad hosts do not excuse each other.
    """
    passing = rates.where("host_rate <= 0.5")
    mean, between = _mean_and_variance(passing if passing.head(1) else rates)
    return min(most_failures, max(mean + 3 * between ** 0.5, (1 + mean) / 2))


def judge_documents(df: DataFrame, text: str = "text", host: str = "source", most_failures: float = MOST_HOST_FAILURES) -> DataFrame:
    """Adds the measures, ``failed``, ``host_rate`` and ``kept``.

    The measures are written once and read for both the hosts' rates and the result.
    Hosts are joined back in ``SALTS`` parts each, so one large host is not one task.
    """
    others = [quoted(c) for c in df.columns if c != text and c.lower() not in ("failed", "host_rate", "kept")]
    measured = materialize(measure_texts(df, text).select(*[c for c in others], *MEASURES, "failed"), "quality-rules")
    rates = host_failure_rates(measured, host)
    limit = host_limit(rates, most_failures)
    rates = rates.select("_host", "host_rate", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_part"))
    salt = F.pmod(F.xxhash64(*[quoted(c) for c in measured.columns]), F.lit(SALTS)).cast("int")
    rows = measured.select(F.struct("*").alias("_row"), quoted(host).alias("_from"), salt.alias("_salt"))
    joined = rows.join(rates, F.col("_from").eqNullSafe(F.col("_host")) & (F.col("_salt") == F.col("_part")), "left")
    return joined.select(*[F.col("_row")[c].alias(c) for c in measured.columns], "host_rate",
                         (~F.col("_row")["failed"] & (F.col("host_rate") <= limit)).alias("kept"))


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "source")
    return judge_documents(docs).select("doc_id", *MEASURES, "kept", "host_rate")
