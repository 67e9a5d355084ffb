"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from martlake.llm import near_duplicates as nd


def plain_components(texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [(i, len(s), x) for i, (s, x) in enumerate(zip(sets, label))]


def made_up(seed, n):
    """Texts with copies, chains of small edits, a passage that many share, and very short ones."""
    rng = random.Random(seed)
    say = lambda k: [f"w{rng.randrange(3000)}" for _ in range(k)]
    passage, texts = say(60), [None, "", " \n", "One", "one", "a b c", "A B\tC", "a b c d e", "a b c d e f"]
    while len(texts) < n:
        text = say(rng.choice([6, 20, 60, 150]))
        if rng.random() < 0.4:
            text += passage
        for _ in range(rng.choice([1, 1, 1, 2, 12])):
            texts.append(" ".join(text))
            if rng.random() < 0.8:
                text = list(text)
                for _ in range(rng.choice([1, 1, 2])):
                    text[rng.randrange(len(text))] = f"n{rng.randrange(9999)}"
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_all_pairs(spark, tmp_path, seed):
    texts = made_up(seed, 400)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = nd.document_components(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == plain_components(texts)


def test_one_of_each_stays(spark):
    text = " ".join(map(str, range(40)))
    rows = [(5, text, "a"), (3, text + " x", "b"), (3, text + " x", "b"), (None, text, None), (9, "other words here", "c"), (10, None, "d"), (11, "", "e"),
            (9, text, "f")]
    df = spark.createDataFrame(rows, "doc_id long, text string, id string")
    out = nd.keep_one_of_each(df)
    assert out.columns == df.columns and sorted(r["id"] for r in out.collect()) == ["b", "c", "d", "e"]
    assert nd.keep_one_of_each(df.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {tuple(r) for r in nd.connected_components(links).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}
