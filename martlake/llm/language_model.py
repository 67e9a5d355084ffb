"""Log-likelihood of whole documents under a recurrent language model of their own corpus.

Words are counted over all training documents. The most frequent ones are the
vocabulary of a gated recurrent network, whose output softmax is factored into
classes: first the class of the next word, then the word within its class. All
rarer words share one entry, and which of them it is follows from the counts, so
every text has a probability.

The network learns from every word of the training documents, which are cut into
stretches. Tasks learn from their documents by truncated backpropagation, each from
the same start, and their weights are averaged after each round. For scoring, a document is read to its
end, with the state carried from window to window.

Counts of the frequent words travel to all tasks, in a table of fixed size. The
others, whose number grows with the corpus, are joined in Spark.

A null or empty text consists of the end of the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import recurrent
from martlake.llm.arrays import add_tables, chunks, quoted, split_words, table_slices
from martlake.llm.labels import fold
from martlake.session import materialize

HEAD = 200_000
CLASSES = 64
CLASS_SIZE = 64
SIZE = 24
WINDOW = 32
STRETCH = 64
LANES = 16
ROUNDS = 2
CELLS = 1 << 17
READ_BYTES = 12 << 20
SMOOTHING = 0.1
END = np.uint64(0x656E64)

Params = dict[str, np.ndarray]
SHAPES = {"word": (CLASSES * CLASS_SIZE, SIZE), "input": (SIZE, 3 * SIZE), "gate": (3 * SIZE,), "state": (SIZE, 3 * SIZE),
          "class": (SIZE, CLASSES), "class_bias": (CLASSES,), "within": (CLASSES, SIZE, CLASS_SIZE), "within_bias": (CLASSES, CLASS_SIZE)}


class Vocabulary(NamedTuple):
    """The most frequent words, sorted by hash: their counts, and their entries in the network (0: shared by all others)."""

    words: np.ndarray
    counts: np.ndarray
    entries: np.ndarray
    total: int
    distinct: int

    @property
    def entry_counts(self) -> np.ndarray:
        """Training tokens of each network entry."""
        found = np.bincount(self.entries, self.counts, CLASSES * CLASS_SIZE)
        found[0] = self.total - found[1:].sum()
        return found

    @property
    def shared(self) -> tuple[float, float]:
        """Sum of the smoothed counts of all words, and of those that share entry 0."""
        own = self.entries > 0
        return (self.total + SMOOTHING * (self.distinct + 1),
                self.total - self.counts[own].sum() + SMOOTHING * (self.distinct - own.sum() + 1))


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and its end, and the bounds of the texts."""
    found, lengths = [], []
    for part in chunks(column):
        words = split_words(part)
        found.append(np.insert(words.hashes, words.bounds[1:], END))
        lengths.append(words.counts + 1)
    bounds = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]) if lengths else np.zeros(1, np.int64)
    return np.concatenate(found) if found else np.zeros(0, np.uint64), bounds


def count_words(df: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (a hash) and ``n`` over all texts, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.unique(tokens_of(batch[0])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return df.select(text).mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame, head: int) -> DataFrame:
    """Little more than the ``head`` most frequent words, so that few are sorted in one place.

    Two small histograms find where to cut: how many words have each count, then how the
    words of the last count spread over slices of their hashes, which order equal counts.
    """
    def cut(of: DataFrame, key: Column, wanted: int) -> tuple[int | None, int]:
        """The key at which ``wanted`` words are reached, and how many of them it must give."""
        for value, words in sorted(map(tuple, of.groupBy(key.alias("key")).count().collect())):
            if words >= wanted:
                return value, wanted
            wanted -= words
        return None, wanted

    # Counts are exact up to 1000, and in steps of less than a tenth beyond.
    rank = -F.when(F.col("n") <= 1000, F.col("n")).otherwise(1001 + F.floor(8 * F.log2(F.col("n") / 1000))).cast("long")
    last, wanted = cut(counts, rank, head)
    if last is None:
        return counts
    part = F.shiftright("word", 52)
    final, _ = cut(counts.where(rank == last), part, wanted) if last >= -1000 else (None, 0)
    return counts.where((rank < last) | ((rank == last) & (F.lit(True) if final is None else part <= final)))


def read_vocabulary(counts: DataFrame, head: int = HEAD) -> Vocabulary:
    """The ``head`` most frequent words of a table of counts, and the totals of all."""
    total = counts.agg(F.sum("n"), F.count("*")).first()
    top = _frequent(counts, head).orderBy(F.desc("n"), "word").limit(head).toArrow()
    words, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    entries = np.arange(1, len(words) + 1)
    entries[entries >= CLASSES * CLASS_SIZE] = 0
    order = np.argsort(words)
    return Vocabulary(words[order], n[order], entries[order], total[0] or 0, total[1])


def new_params(vocabulary: Vocabulary, seed: int = 5) -> Params:
    """Small random weights; the biases alone give each word its share of the corpus."""
    rng = np.random.default_rng(seed)
    p = {k: rng.normal(0, 0.1, s).astype(np.float32) for k, s in SHAPES.items()}
    own = (vocabulary.entry_counts + SMOOTHING).reshape(CLASSES, CLASS_SIZE)
    p["class_bias"] = np.log(own.sum(1) / own.sum()).astype(np.float32)
    p["within_bias"] = np.log(own / own.sum(1, keepdims=True)).astype(np.float32)
    p["state"] *= 2
    p["gate"][:SIZE] -= 1
    return p


def pack(p: Params) -> np.ndarray:
    return np.concatenate([p[k].ravel() for k in SHAPES])


def unpack(flat: np.ndarray) -> Params:
    stops = np.cumsum([np.prod(s) for s in SHAPES.values()])
    return {k: part.reshape(s).astype(np.float32) for (k, s), part in zip(SHAPES.items(), np.split(flat, stops[:-1]))}


def look_up(vocabulary: Vocabulary, tokens: np.ndarray) -> np.ndarray:
    """Each token's place in the vocabulary, -1 if it has none."""
    if not len(vocabulary.words):
        return np.full(len(tokens), -1)
    at = np.minimum(np.searchsorted(vocabulary.words, tokens), len(vocabulary.words) - 1)
    return np.where(vocabulary.words[at] == tokens, at, -1)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    """Turns each row of ``x`` into log probabilities, in place."""
    x -= x.max(1, keepdims=True)
    x -= np.log(np.exp(x).sum(1, keepdims=True))
    return x


def log_likelihood(p: Params, states: np.ndarray, targets: np.ndarray, learn: bool = False) -> tuple[np.ndarray, Params, np.ndarray]:
    """Natural log probability of each target entry after its state; with ``learn``, gradients of their negative sum too."""
    # Sorted by class, the states of each one lie together; only products with its weights are taken class by class.
    order = np.argsort(targets // CLASS_SIZE, kind="stable")
    states, rows = states[order], np.arange(len(targets))
    kinds, places = np.divmod(targets[order], CLASS_SIZE)
    stops = np.searchsorted(kinds, np.arange(CLASSES + 1))
    filled = np.flatnonzero(np.diff(stops))
    spans = list(zip(filled.tolist(), stops[filled].tolist(), stops[filled + 1].tolist()))
    by_class = _log_softmax(states @ p["class"] + p["class_bias"])
    within = p["within_bias"][kinds]
    for k, a, b in spans:
        within[a:b] += states[a:b] @ p["within"][k]
    within = _log_softmax(within)
    found = np.empty(len(targets), within.dtype)
    found[order] = by_class[rows, kinds] + within[rows, places]
    if not learn:
        return found, {}, None
    d, inner = np.exp(by_class), np.exp(within)
    d[rows, kinds] -= 1
    inner[rows, places] -= 1
    g = {"class": states.T @ d, "class_bias": d.sum(0), "within": np.zeros_like(p["within"]), "within_bias": np.zeros_like(p["within_bias"])}
    if spans:
        g["within_bias"][filled] = np.add.reduceat(inner, stops[filled])
    sorted_back = d @ p["class"].T
    for k, a, b in spans:
        g["within"][k] = states[a:b].T @ inner[a:b]
        sorted_back[a:b] += inner[a:b] @ p["within"][k].T
    dstates = np.empty_like(sorted_back)
    dstates[order] = sorted_back
    return found, g, dstates


def learn_window(p: Params, inputs: np.ndarray, targets: np.ndarray, there: np.ndarray, h: np.ndarray) -> tuple[float, Params, np.ndarray]:
    """Loss per token and gradients of one window of (steps, lanes) entries from state ``h``, and the state after it."""
    x = p["word"][inputs]
    states, saved = recurrent.run(x @ p["input"] + p["gate"], there, p["state"], True, h)
    inside = there[:, :, 0] > 0
    n = max(1, inside.sum())
    logs, g, d = log_likelihood(p, states[inside], targets[inside], True)
    dstates = np.zeros(states.shape, d.dtype)
    dstates[inside] = d
    dx, g["state"] = recurrent.run_back(dstates, there, p["state"], saved)
    flat = dx.reshape(-1, 3 * SIZE)
    g["input"], g["gate"] = x.reshape(-1, SIZE).T @ flat, flat.sum(0)
    g["word"], order = np.zeros_like(p["word"]), np.argsort(inputs, axis=None, kind="stable")
    words, first = np.unique(inputs.ravel()[order], return_index=True)
    g["word"][words] = np.add.reduceat((flat @ p["input"].T)[order], first)
    for v in g.values():
        v /= n
    return -logs.sum() / n, g, states[-1]


def stretches_of(a: int, b: int) -> list[tuple[int, int]]:
    """Bounds of the stretches of at most STRETCH tokens that make up the text from ``a`` to ``b``."""
    return [(start, min(start + STRETCH, b)) for start in range(a, b, STRETCH)]


def fit_stretches(p: Params, texts: Iterator[np.ndarray], rate: float = 0.1) -> int:
    """Improves ``p`` in place by truncated backpropagation over texts of at most STRETCH entries; returns their number of entries."""
    past, scratch = {k: np.full_like(v, 1e-3) for k, v in p.items()}, {k: np.empty_like(v) for k, v in p.items()}
    seen, lanes = 0, []

    def fit() -> None:
        steps = -(-max(map(len, lanes)) // WINDOW) * WINDOW
        table, there = np.zeros((steps + 1, len(lanes)), np.int64), np.zeros((steps, len(lanes), 1), np.float32)
        for i, text in enumerate(lanes):
            table[1:len(text) + 1, i], there[:len(text), i] = text, 1
        h = np.zeros((len(lanes), SIZE), np.float32)
        for t in range(0, steps, WINDOW):
            _, g, h = learn_window(p, table[t:t + WINDOW], table[t + 1:t + WINDOW + 1], there[t:t + WINDOW], h)
            for k, grad in g.items():
                past[k] += np.multiply(grad, grad, out=scratch[k])
                grad *= rate
                grad /= np.sqrt(past[k], out=scratch[k])
                p[k] -= grad

    for text in texts:
        lanes.append(text)
        seen += len(text)
        if len(lanes) == LANES:
            fit()
            lanes.clear()
    if lanes:
        fit()
    return seen


def fit_network(df: DataFrame, vocabulary: Vocabulary, text: str = "text", rounds: int = ROUNDS) -> Params:
    """Weights learnt from all tokens of every text, each text in one of the rounds."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    params = new_params(vocabulary)
    for i in range(rounds):
        start = df.sparkSession.sparkContext.broadcast(params)

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def stretches() -> Iterator[np.ndarray]:
                for batch in batches:
                    tokens, bounds = tokens_of(batch[0])
                    at = look_up(shared.value, tokens)
                    entries = np.where(at >= 0, shared.value.entries[at], 0) if len(shared.value.entries) else np.zeros_like(at)
                    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
                        for start, stop in stretches_of(a, b):
                            yield entries[start:stop]

            own = {k: v.copy() for k, v in start.value.items()}
            if seen := fit_stretches(own, stretches()):
                yield from table_slices(np.append(pack(own) * seen, seen).astype(np.float32))

        part = df.where(F.pmod(F.xxhash64(text), F.lit(rounds)) == i).select(text)
        sums = add_tables(part.mapInArrow(fit, "slice bigint, part binary"), np.float32)
        if len(sums):
            size = sum(int(np.prod(s)) for s in SHAPES.values())
            params = unpack(sums[:size] / sums[size])
    return params


def read_documents(p: Params, entries: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Log10 probability of the entries of each document, read side by side to their ends."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    lengths, starts, sums = lengths[order], bounds[:-1][order], np.zeros(len(order))
    table = p["word"] @ p["input"] + p["gate"]
    h, t = np.zeros((len(order), SIZE), np.float32), 0
    while active := int(np.searchsorted(-lengths, -t, side="left")):
        steps = max(1, min(64, CELLS // active, int(lengths[0]) - t))
        at = t + np.arange(steps)[:, None]
        inside = at < lengths[:active]
        at = np.where(inside, starts[:active] + at, 0)
        before = np.where(inside & (at > starts[:active]), entries[at - 1], 0)
        states, _ = recurrent.run(table[before], inside[:, :, None].astype(np.float32), p["state"], h=h[:active])
        h = states[-1]
        logs, _, _ = log_likelihood(p, states[inside], entries[at[inside]])
        sums[:active] += np.bincount(np.nonzero(inside)[1], logs, active)
        t += steps
    out = np.empty(len(order))
    out[order] = sums / np.log(10)
    return out


FOUND = {"n_tokens": pa.int64(), "head_known": pa.int64(), "n_shared": pa.int64(), "network": pa.float64(), "head_logs": pa.float64(),
         "shared_logs": pa.float64(), "rare": pa.list_(pa.int64()), "times": pa.list_(pa.int64())}
FOUND_SCHEMA = ("struct<n_tokens:bigint,head_known:bigint,n_shared:bigint,network:double,head_logs:double,shared_logs:double,"
                "rare:array<bigint>,times:array<bigint>>")


def _read_batch(column: pa.Array, vocabulary: Vocabulary, p: Params) -> pa.Array:
    """All that is known of each text without the counts of rare words, and those words."""
    tokens, bounds = tokens_of(column)
    rows = np.repeat(np.arange(len(column)), np.diff(bounds))
    at = look_up(vocabulary, tokens)
    known = at >= 0
    entries = np.where(known, vocabulary.entries[at], 0) if len(vocabulary.entries) else np.zeros_like(at)
    logs = np.where(known, np.log10(vocabulary.counts[at] + SMOOTHING), 0) if len(vocabulary.counts) else np.zeros(len(at))
    total = lambda mask, weights=None: np.bincount(rows[mask], None if weights is None else weights[mask], len(column))
    order = np.lexsort((tokens[~known], rows[~known]))
    word, row = tokens[~known][order], rows[~known][order]
    first = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (row[1:] != row[:-1]))) if len(word) else np.zeros(0, np.int64)
    stops = pa.array(np.searchsorted(row[first], np.arange(len(column) + 1)).astype(np.int32))
    times = np.diff(np.append(first, len(word)))
    columns = [np.diff(bounds), total(known), total(entries == 0), read_documents(p, entries, bounds), total(known, logs), total(known & (entries == 0), logs)]
    return pa.StructArray.from_arrays([*(pa.array(c, t) for c, t in zip(columns, FOUND.values())), pa.ListArray.from_arrays(stops, pa.array(word[first].view(np.int64))),
                                       pa.ListArray.from_arrays(stops, pa.array(times.astype(np.int64)))], list(FOUND))


def score_texts(df: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """``df`` without its text, as ``row``, with its log10 probabilities under the word counts and the network, learnt where ``learn`` holds.

    Adds ``n_tokens``, ``n_known`` (tokens seen in learning), ``train_tokens``, ``base_score`` and ``score``.
    """
    training = df.where(learn)
    counts = materialize(count_words(training, text), "word-counts")
    vocabulary = read_vocabulary(counts)
    params = fit_network(training, vocabulary, text)
    shared = df.sparkSession.sparkContext.broadcast((vocabulary, params))

    def read_texts(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([_read_batch(part, *shared.value) for part in chunks(column, READ_BYTES)] or [_read_batch(column, *shared.value)])

    read = F.arrow_udf(read_texts, FOUND_SCHEMA)
    others = F.struct(*[quoted(c) for c in df.columns if c != text]).alias("row")
    found = df.select(others, read(quoted(text)).alias("found")).select("row", "found.*")
    found = materialize(found.withColumn("at", F.monotonically_increasing_id()), "read-texts")  # written, hence fixed
    rare = found.select("at", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("at", F.col("x.rare").alias("word"), F.col("x.times").alias("times"))
    n = F.coalesce("n", F.lit(0))
    rare = rare.join(counts, "word", "left").groupBy("at").agg(F.sum(F.col("times") * F.log10(n + SMOOTHING)).alias("rare_logs"),
                                                               F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("rare_known"))
    everything, sharing = map(float, np.log10(vocabulary.shared))
    logs = F.coalesce("rare_logs", F.lit(0.0))
    return found.join(rare, "at", "left").select(
        "row", "n_tokens", (F.col("head_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("head_logs") + logs - F.col("n_tokens") * everything).alias("base_score"),
        (F.col("network") + F.col("shared_logs") + logs - F.col("n_shared") * sharing).alias("score"))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-likelihood of every document; a tenth of the documents is held out from learning."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 10) == 0, F.lit(False))
    scored = score_texts(docs.withColumn("held_out", held_out), ~held_out)
    return scored.select("row.doc_id", "row.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
