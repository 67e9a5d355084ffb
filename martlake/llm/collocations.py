"""Phrases whose words stand together more often than chance makes them.

Only the longest windows are counted: at every word one window begins, made of the
word and the next ones of its piece of text, padded with nulls where the piece ends.
Sums over ever shorter prefixes of these windows, a ROLLUP, are then the counts of
all shorter phrases, so the text is not exploded once for every length.

A phrase is as strong as its weakest cut: its own count squared over the product of
the counts of the two parts. Parts of a longer phrase that mostly occur inside it
are left out.

Most windows of a corpus are unique. A pass over the texts for each length, from two
words on, marks the phrases that occur often enough, looking only at those whose parts
do. Windows end where they stop being frequent, so few distinct ones are left to count.

Words travel as 64-bit hashes, and only the phrases that are reported are spelled
out again. Null and empty texts have no words; a null language is ``und``. Repeated
rows count each time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.llm.arrays import LOWER, Words, chunks, mix, quoted, split_words
from martlake.session import materialize

BREAKS = b".,;:!?\n\x0b\x0c\r"
MOST_WORDS = 3
LEAST_COUNT = 10
COVERED_PERCENT = 50
FIRST = 2000
SALTS = 64
TABLE_BITS = 1 << 26
KEY_BITS = 40

_BLOCK = 1 << 16
_STEP = np.uint64(0xD6E8FEB86659FD93)

_BREAK = np.zeros(256, bool)
_BREAK[list(BREAKS)] = True
_INSIDE = ~_BREAK
_INSIDE[list(b" \t")] = False


def _pieces(words: Words) -> np.ndarray:
    """A number for each word; words with nothing but blanks between them share it."""
    if not len(words.hashes):
        return np.zeros(0, np.int64)
    breaks = np.concatenate([[0], np.cumsum(_BREAK[words.data])])
    apart = breaks[words.starts[1:]] > breaks[words.ends[:-1]]
    rows = words.rows
    return np.cumsum(np.concatenate([[True], apart | (rows[1:] != rows[:-1])]))


class _Text:
    """Words of a few texts with, for each, its language and the words that follow it in the same piece."""

    def __init__(self, texts: pa.Array, langs: pa.Array, most_words: int):
        words = split_words(texts, inside=_INSIDE)
        n, pieces = len(words.hashes), _pieces(words)
        self.langs, self.rows = langs, words.rows
        lang = langs.dictionary_encode()
        of_lang = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "big") for x in lang.dictionary.to_pylist()], np.uint64)
        self.lang = of_lang[lang.indices.to_numpy(zero_copy_only=False)[self.rows]] if n else np.zeros(0, np.uint64)
        self.leads, self.there = [], []
        for i in range(most_words):
            there = np.zeros(n, bool)
            there[:max(n - i, 0)] = pieces[i:] == pieces[:max(n - i, 0)]
            self.there.append(there)
            self.leads.append(np.where(there, np.concatenate([words.hashes[i:], np.zeros(min(i, n), np.uint64)]), np.uint64(0)))

    def phrases(self, length: int) -> np.ndarray:
        """A hash of each word with the ``length`` - 1 next ones and the language."""
        key = mix(self.leads[0] ^ self.lang)
        for lead in self.leads[1:length]:
            key = mix(key * _STEP + lead)
        return key

    def candidates(self, frequent: list[np.ndarray]) -> list[np.ndarray]:
        """For one word, two and so on, where a phrase begins whose shorter parts are all frequent;
        those of the lengths that ``frequent`` has tables for are frequent themselves."""
        kept = [self.there[0]]
        for length in range(2, len(self.leads) + 1):
            so_far = self.there[length - 1] & kept[-1] & np.concatenate([kept[-1][1:], [False]])[:len(self.lang)]
            if length - 2 < len(frequent):
                table = frequent[length - 2]
                slots = (self.phrases(length) & np.uint64(8 * len(table) - 1)).astype(np.int64)
                so_far &= (table[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
            kept.append(so_far)
        return kept

    def windows(self, frequent: list[np.ndarray]) -> pa.RecordBatch:
        """The distinct windows and how often each occurs. Words with which no frequent phrase goes on are left out."""
        kept, key = self.candidates(frequent), mix(self.leads[0] ^ self.lang)
        for i in range(1, len(self.leads)):
            key = mix(key * _STEP + np.where(kept[i], self.leads[i], np.uint64(i)))
        _, first, count = np.unique(key, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([
            self.langs.take(pa.array(self.rows[first])), *[pa.array(x[first].view(np.int64), mask=~k[first]) for x, k in zip(self.leads, kept)],
            pa.array(count)], ["lang", *[f"w{i + 1}" for i in range(len(kept))], "count"])


def _read(texts: DataFrame, most_words: int, rows: Callable[[_Text], pa.RecordBatch], schema: str) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in chunks(batch["text"]):
                yield rows(_Text(part, batch["lang"].slice(done, len(part)), most_words))
                done += len(part)

    return texts.select("lang", "text").mapInArrow(read, schema)


def frequent_phrases(texts: DataFrame, length: int, least: int, shorter: Broadcast) -> np.ndarray:
    """A table of ``TABLE_BITS`` bits, with a bit set for each phrase of ``length`` words that occurs ``least`` times.

    ``shorter`` has the tables of the phrases of two words and more that are shorter. Phrases that share
    a bit with a frequent one are taken for frequent, which costs time but changes no count. For the
    same reason ``KEY_BITS`` of a hash are enough to count by.
    """

    def count(text: _Text) -> pa.RecordBatch:
        found, counts = np.unique(text.phrases(length)[text.candidates(shorter.value)[length - 1]] & np.uint64((1 << KEY_BITS) - 1), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["phrase", "count"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, slot in zip(batch["block"].to_pylist(), batch["slot"].to_pylist()):
                blocks.setdefault(block, np.zeros(_BLOCK, bool))[slot] = True
        yield pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int64()), pa.array([np.packbits(b, bitorder="little").tobytes() for b in blocks.values()],
                                                                                       pa.binary())], ["block", "bits"])

    phrases = _read(texts, length, count, "phrase bigint, count bigint").groupBy("phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    slot = F.col("phrase").bitwiseAND(TABLE_BITS - 1)
    marks = phrases.select(F.floor(slot / _BLOCK).alias("block"), (slot % _BLOCK).alias("slot")).repartition("block").mapInArrow(mark, "block bigint, bits binary")
    table = np.zeros(TABLE_BITS // 8, np.uint8)
    for block, bits in marks.collect():  # at most TABLE_BITS / 8 bytes
        table[block * _BLOCK // 8:(block + 1) * _BLOCK // 8] = np.frombuffer(bits, np.uint8)
    return table


def count_phrases(texts: DataFrame, most_words: int = MOST_WORDS, least: int = LEAST_COUNT) -> DataFrame:
    """``lang``, ``words`` (hashes) and ``count`` of all phrases that occur ``least`` times; no words stand for all words.

    ``texts`` has the columns ``lang``, without nulls, and ``text``.
    """
    context, tables = texts.sparkSession.sparkContext, []
    frequent = context.broadcast(tables)
    for length in range(2, most_words + 1):
        tables = [*tables, frequent_phrases(texts, length, least, frequent)]
        frequent = context.broadcast(tables)
    columns = [f"w{i + 1}" for i in range(most_words)]
    windows = _read(texts, most_words, lambda text: text.windows(frequent.value), f"lang string, {', '.join(f'{c} bigint' for c in columns)}, count bigint")
    sums = texts.sparkSession.sql(
        f"SELECT lang, array({', '.join(columns)}) AS words, grouping_id() AS rolled, sum(count) AS count "
        f"FROM {{windows}} GROUP BY lang, ROLLUP ({', '.join(columns)}) HAVING sum(count) >= {int(least)}", windows=windows)
    length = most_words - F.bit_count("rolled")
    # A window that ends early is no phrase of the full length; its own words are counted as a prefix.
    whole = (length == 0) | F.get("words", length - 1).isNotNull()
    return sums.where(whole).select("lang", F.slice("words", F.lit(1), length).alias("words"), "count")


def _weakest_cuts(phrases: DataFrame) -> DataFrame:
    """Phrases of two words and more with ``a``, and ``score``, ``l`` and ``r`` of the cut that scores lowest."""
    cut = phrases.where(F.size("words") > 1).withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cut = cut.select("lang", "words", F.col("count").alias("a"), "k", F.slice("words", F.lit(1), F.col("k")).alias("left"),
                     F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    parts = (cut.join(phrases.select("lang", F.col("words").alias("left"), F.col("count").alias("l")), ["lang", "left"])
             .join(phrases.select("lang", F.col("words").alias("right"), F.col("count").alias("r")), ["lang", "right"]))
    a, l, r = (F.col(c).cast("decimal(16,0)") for c in "alr")
    score = F.call_function("div", F.lit(1000000).cast("decimal(7,0)") * (a * a), l * r)
    lowest = parts.withColumn("score", score).groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "words", "a", "cut.score", "cut.l", "cut.r")


def _inside_longer(phrases: DataFrame) -> DataFrame:
    """``words`` of phrases that stand inside longer ones, and the largest count of such a longer phrase."""
    size = F.size("words")
    spans = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda start: F.slice("words", start, n))))
    return phrases.where(size > 2).select("lang", F.explode(spans).alias("words"), "count").groupBy("lang", "words").agg(F.max("count").alias("longer"))


def _spelled(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """``hash`` and ``word`` for the given hashes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch[0]):
                words = split_words(part, inside=_INSIDE)
                found, first = np.unique(words.hashes, return_index=True)
                lengths = (words.ends - words.starts)[first]
                stops = np.cumsum(lengths)
                letters = LOWER[words.data[np.repeat(words.starts[first] - stops + lengths, lengths) + np.arange(lengths.sum())]]
                spelled = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(np.concatenate([[0], stops]).astype(np.int64)), pa.py_buffer(letters))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), spelled.cast(pa.string())], ["hash", "word"])

    return texts.select("text").mapInArrow(read, "hash bigint, word string").join(hashes, "hash", "left_semi").dropDuplicates(["hash"])


def _ranked(df: DataFrame, first: int, *ties: str) -> DataFrame:
    """Each language's first rows by score and count; rows that tie on all columns given stay together.

    Parts of a language are ranked before the whole, so that no task gets all of its phrases.
    """
    order = [F.desc("score"), F.desc("a"), *ties]
    parts = df.withColumn("salt", F.pmod(F.xxhash64("words"), F.lit(SALTS)))
    parts = parts.withColumn("rank", F.rank().over(Window.partitionBy("lang", "salt").orderBy(*order))).where(F.col("rank") <= first)
    return parts.drop("salt").withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= first)


def find_collocations(df: DataFrame, text: str = "text", lang: str = "lang", most_words: int = MOST_WORDS,
                      least: int = LEAST_COUNT, first: int = FIRST) -> DataFrame:
    """Each language's ``first`` strongest phrases of 2 to ``most_words`` words that occur ``least`` times.

    ``a`` is a phrase's count, ``l`` and ``r`` are those of the parts of its weakest cut,
    ``n`` is the number of words in the language and ``score`` 1000000 * a * a / (l * r), floored.
    """
    texts = df.select(quoted(text).alias("text"), F.coalesce(quoted(lang), F.lit("und")).alias("lang"))
    phrases = materialize(count_phrases(texts, most_words, least), "phrases")
    totals = phrases.where(F.size("words") == 0).select("lang", F.col("count").alias("n"))
    scored = _weakest_cuts(phrases).join(_inside_longer(phrases), ["lang", "words"], "left")
    scored = scored.where(F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("a"))).drop("longer")
    best = materialize(_ranked(scored, first).drop("rank"), "best-phrases")
    places = best.select("lang", "words", F.posexplode("words").alias("at", "hash"))
    words = _spelled(texts, places.select("hash").distinct())
    phrase = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ")
    spelled = best.join(places.join(words, "hash").groupBy("lang", "words").agg(phrase.alias("phrase")), ["lang", "words"])
    return _ranked(spelled, first, "phrase").join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language of the documents."""
    return find_collocations(spark.read.parquet(f"{source_dir}/documents.parquet").select("text", "lang"))


CORPUS_COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
         unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents
), split AS (
  SELECT lang, list_filter(regexp_split_to_array(piece, '[\x20\x09]+'), lambda w: w <> '') AS words FROM pieces
), phrases AS (
  SELECT lang, m, array_to_string(words[i:i + m - 1], ' ') AS phrase, words[i:i + m - 1] AS words, count(*) AS f
  FROM split, unnest([1, 2, 3]) AS sizes(m), unnest(range(1, len(words) - m + 2)) AS starts(i)
  GROUP BY ALL
), candidates AS (
  SELECT * FROM phrases WHERE m > 1 AND f >= 10
), cuts AS (
  SELECT c.lang, c.phrase, c.f AS a, x.f AS l, y.f AS r, k, (1000000::HUGEINT * c.f * c.f) // (x.f::HUGEINT * y.f) AS score
  FROM candidates c, unnest(range(1, c.m)) AS ks(k)
  JOIN phrases x ON x.lang = c.lang AND x.words = c.words[1:k]
  JOIN phrases y ON y.lang = c.lang AND y.words = c.words[k + 1:]
), weakest AS (
  SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), kept AS (
  SELECT * FROM weakest w WHERE NOT EXISTS (
    SELECT 1 FROM candidates c WHERE c.lang = w.lang AND c.m = 3 AND 100 * c.f >= 50 * w.a
      AND (array_to_string(c.words[1:2], ' ') = w.phrase OR array_to_string(c.words[2:3], ' ') = w.phrase))
), totals AS (
  SELECT lang, sum(f)::BIGINT AS n FROM phrases WHERE m = 1 GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score::BIGINT AS score
FROM kept JOIN totals USING (lang) QUALIFY rank <= 2000
"""
