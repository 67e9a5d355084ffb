"""Benchmark passages in documents, against a search of every window."""

from __future__ import annotations

import random
import re

from martlake.llm import decontamination as dc

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_match(text, items, size):
    words, hit, ids = words_of(text), set(), set()
    for item_id, item in items:
        w = words_of(item)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            window = w[i:i + size]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    ids.add(item_id)
    return len(words), len(hit), sorted(ids)


def test_matches_equal_a_search_of_every_window():
    rng = random.Random(5)
    say = lambda n: "".join(rng.choice(["a", "B", "é", "c1", "Ä"]) + rng.choice([" ", ", ", "\n", " -"]) for _ in range(n))
    for _ in range(300):
        items = [(str(i), say(rng.choice([0, 1, 2, 4, 6]))) for i in range(4)]
        text = say(rng.randrange(25)) + rng.choice(items)[1]
        found = dc.Automaton(items, 3).match(text)
        assert (found["n_words"], found["n_hit"], found["items"]) == plain_match(text, items, 3)
        assert sum(len(words_of(text[h["start"]:h["end"]])) for h in found["hits"]) == found["n_hit"]


def test_offsets_point_into_the_original():
    text = "Ünrelated — The QUICK, brown fox! jumps"
    hit, = dc.Automaton([("1", "the quick brown fox")], 4).match(text)["hits"]
    assert text[hit["start"]:hit["end"]] == "The QUICK, brown fox"


def test_odd_rows_and_dropping(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    docs = spark.createDataFrame([(1, f"x {passage}", "a"), (2, None, None), (2, "", None), (4, passage + " y" * 300, "b")],
                                 "doc_id long, text string, items string")
    items = spark.createDataFrame([(7, passage), (10, passage + " z"), (None, None)], "item_id long, text string")
    rows = {r["doc_id"]: r for r in dc.find_contamination(docs, items).collect()}
    assert rows[1]["items"] == ["10", "7"] and rows[1]["n_hit"] == 13 and rows[2]["n_words"] == 0
    left = dc.drop_contaminated(docs, items)
    assert left.columns == docs.columns and sorted(r["doc_id"] for r in left.collect()) == [2, 2, 4]
    assert dc.find_contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert dc.drop_contaminated(docs.limit(0), items).count() == 0


def test_a_benchmark_in_parts_finds_the_same(spark):
    rng = random.Random(8)
    say = lambda n: "".join(rng.choice(["a", "B", "é🎉", "c1"]) + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    items = spark.createDataFrame([(i, say(5)) for i in range(12)], "item_id long, text string")
    docs = spark.createDataFrame([(i, say(60), "x") for i in range(40)] + [(40, None, None)], "doc_id long, text string, items string")
    assert len(list(dc.read_items(items, most_bytes=100))) > 2
    whole, parts = dc.find_contamination(docs, items, size=3), dc.find_contamination(docs, items, size=3, most_bytes=100)
    assert parts.columns == whole.columns and sorted(parts.collect(), key=lambda r: r["doc_id"]) == whole.orderBy("doc_id").collect()
