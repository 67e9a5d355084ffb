"""Shards against the best of all possible cuts."""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from martlake.llm import sharding as sh


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=9), st.integers(1, 5))
def test_capacity_is_the_smallest_of_all_cuts(sizes, shards):
    def largest(cuts):
        edges = [0, *cuts, len(sizes)]
        return max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:]))

    best = min(largest(c) for n in range(min(shards, len(sizes))) for c in combinations(range(1, len(sizes)), n))
    assert sh.smallest_capacity(sizes, shards) == best
    ends = sh.even_cuts(sizes, shards, best)
    assert len(ends) == shards and ends[-1] == len(sizes) and ends == sorted(ends) and largest(ends[:-1]) <= best


def test_search_by_ranges_equals_search_by_groups(spark, monkeypatch):
    monkeypatch.setattr(sh, "FEW_GROUPS", 4)
    monkeypatch.setattr(sh, "FIRST_BITS", 3)
    monkeypatch.setattr(sh, "MORE_BITS", 2)
    groups = spark.range(3000).selectExpr("xxhash64(id) AS key", "1 + pmod(xxhash64(id, 1), 900) AS bytes")
    rows = sorted(map(tuple, groups.collect()))
    cuts = sh.find_cuts(groups, 7)
    sums = [sum(b for k, b in rows if sum(k >= c for c in cuts) == i) for i in range(7)]
    assert max(sums) == sh.smallest_capacity([b for _, b in rows], 7)


def check(rows, texts, shards):
    assert sorted(r["doc_id"] for r in rows if r["doc_id"] is not None) == sorted(i for i, _ in texts if i is not None) and len(rows) == len(texts)
    slots, of_text = defaultdict(list), defaultdict(set)
    by_id = dict(texts)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        text = by_id[r["doc_id"]] or ""
        of_text[text].add(r["shard"])
        assert r["size"] == len(text.encode()) + 8 and r["text_crc32"] == zlib.crc32(text.encode())
    assert set(slots) <= set(range(shards)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_text.values())


def test_documents_with_a_large_group_of_copies(spark):
    texts = [(i, "the same text " * 3 if i % 3 == 0 else f"text {i} é" * (i % 7)) for i in range(900)] + [(900, None), (901, ""), (902, "x" * 3000)]
    df = spark.createDataFrame([(i, t, "a", i) for i, t in texts], "doc_id long, text string, shard string, `key` long")
    out = sh.assign_shards(df, 6)
    assert out.columns == ["doc_id", "key", "size", "text_crc32", "shard", "slot"]
    rows = out.collect()
    check(rows, texts, 6)
    sizes = defaultdict(int)
    for r in rows:
        sizes[r["shard"]] += r["size"]
    largest = 42 * 300 + 8 * 300
    assert max(sizes.values()) == largest and len(sizes) == 6
    rest = sorted(sizes.values())[:-1]
    assert rest[-1] - rest[0] <= 3008


def test_empty_and_tiny_tables(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "doc_id long, text string")
    check(sh.assign_shards(df).collect(), [(1, "a"), (2, "b"), (2, "b")], 24)
    assert sh.assign_shards(df.limit(0)).count() == 0


def test_given_documents(spark, sf_mid):
    out = sh.document_shards(spark, sf_mid)
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text")
    rows = out.collect()
    check(rows, [tuple(r) for r in docs.collect()], 24)
    assert {r["law"] for r in rows} == {"bytes"} and {r["grown_shard"] for r in rows} == {None}
