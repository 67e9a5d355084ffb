"""Measures of the quality rules against plain Python, and the hosts' verdicts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from martlake.llm import quality_rules as rules


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_measures_equal_plain_python(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "b", "é🎉", "#x", " "]) + rng.choice([" ", "  ", "\n", "\t", "\r\n", "\x0b"]) for _ in range(rng.randrange(130))) for _ in range(150)]
    texts += [None, "", " ", "a", "a b", " ".join(map(str, range(60))), "x " * 5000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in rules.measure_texts(df).collect():
        assert tuple(r[m] for m in rules.MEASURES) == plain_measures(texts[r["doc_id"]]), texts[r["doc_id"]]


def test_each_rule_decides_what_is_kept(spark):
    words = [f"word{i}" for i in range(60)]
    plain = " ".join(words)
    texts = {  # made up for the test
        "plain": plain, "some symbols": plain + " ######", "many symbols": plain + " #######",
        "one line of three twice": f"{plain}\nx\nx", "two lines of five twice": f"{plain}\nx\nx\ny\ny",
        "short words": " ".join(chr(200 + i) for i in range(60)), "long words": " ".join(w * 3 for w in words)}
    df = spark.createDataFrame([(k, t, "a") for k, t in texts.items()], "doc_id string, text string, source string")
    out = rules.judge_documents(df).collect()
    assert not any(r["base_failed"] for r in out)
    assert {r["doc_id"] for r in out if r["kept"]} == {"plain", "some symbols", "one line of three twice"}


def test_hosts_are_shrunk_and_joined_back(spark):
    good, bad = " ".join(map(str, range(60))), "short"
    rows = [(i, good, "good", 1) for i in range(40)] + [(i, bad, "bad", 1) for i in range(400)]
    rows += [(900, good, "bad", 1), (901, good, None, 1), (902, bad, "new", 1), (903, good, "new", 1), (903, good, "new", 1)]
    out = rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string, kept int"))
    assert out.count() == len(rows)
    kept = {(r["doc_id"], r["source"]): r["kept"] for r in out.where("doc_id >= 900").collect()}
    assert kept == {(900, "bad"): False, (901, None): True, (902, "new"): False, (903, "new"): True}
    assert out.where("source = 'good' and not kept").count() == 0


def test_hosts_of_mostly_junk_are_rejected(spark):
    good, bad = " ".join(map(str, range(60))), "short"
    failing = {f"usual {i}": 2 + i % 5 for i in range(14)} | {"worse": 14} | {f"junk {i}": 34 for i in range(5)}  # of 40 documents
    rows = [(bad if i < n else good, host) for host, n in failing.items() for i in range(40)]
    out = rules.judge_documents(spark.createDataFrame(rows, "text string, source string"))
    kept = {r["source"]: r["n"] for r in out.where("kept").groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert kept == {host: 40 - n for host, n in failing.items() if not host.startswith("junk")}


def test_empty_table(spark):
    assert rules.judge_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_columns_named_like_inner_steps_stay(spark):
    names = ["_body", "_words", "_lines", "_n_lines", "_row", "_host", "_from", "_salt", "_part", "n", "a.b"]
    df = spark.createDataFrame([("one two three " * 30, "h", *names), (None, None, *names)], ", ".join(f"`{c}` string" for c in ["text", "source", *names]))
    rows = rules.judge_documents(df).collect()
    assert len(rows) == 2 and all(r[c] == c for r in rows for c in names)
    assert sorted(r.n_words for r in rows) == [0, 90]
