"""SentencePiece ids through the chunk table against the library's own encoding of whole texts."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from martlake.llm import sentence_pieces as sp

ODD = ["", " ", "   ", "a  b", " a", "a ", "a\nb\tc", "<s> x </s>", "a▁b", "▁", "　x y", "a\x00b", "日本語 🎉", "x" * 5000, "�"]
TABLE = sp.ChunkTable(sp.read_model(), most_bytes=10_000)


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" ▁ab\n"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_ids_equal_the_whole_text_encoding(text):
    assert next(TABLE.encode([text])) == TABLE.model.encode(text, add_eos=True)


def test_round_trip_and_digests(spark):
    df = spark.createDataFrame([*enumerate(ODD), (None, None), (0, "")], "doc_id long, text string")
    rows = sp.decode_ids(sp.encode_texts(df)).collect()
    assert all(r["decoded"] == (r["text"] or "").replace("▁", " ") for r in rows)
    for r in sp.token_digests(df).collect():
        ids = TABLE.model.encode(r["text"] or "", add_eos=True)
        assert r["n_tokens"] == len(ids) and r["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(TABLE.model.decode(ids).encode()).hexdigest()
    assert sp.encode_texts(df.limit(0)).count() == 0
