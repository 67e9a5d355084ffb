"""Aligned tokens against a plain computation on whole texts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martlake.llm import alignment as al

FOLDER = os.environ["TOKENIZER_DIR"]
A = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
A.encode_special_tokens = True
B = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
LETTERS = al.byte_letters()


def plain_groups(text):
    """Groups as pairs of id lists."""
    if not text:
        return []
    sides = []
    for ids, raw in (((i := A.encode(" " + text, add_special_tokens=False).ids), [bytes(LETTERS[c] for c in A.id_to_token(x)) for x in i]),
                     ((i := B.encode(text)), [bytes([int(B.id_to_piece(x)[3:5], 16)]) if B.is_byte(x) else B.id_to_piece(x).replace("▁", " ").encode() for x in i])):
        if b"".join(raw) != (" " + text).encode():
            return []
        ends, at = [], 0
        for r in raw:
            at += len(r)
            ends.append(at)
        sides.append(list(zip(ends, ids)))
    common = sorted({e for e, _ in sides[0]} & {e for e, _ in sides[1]})
    return [tuple([i for e, i in side if start < e <= end] for side in sides) for start, end in zip([0, *common], common)]


def plain(texts):
    links = [Counter((a, b) for g in plain_groups(t) for a in g[0] for b in g[1]) for t in texts]
    count = Counter(p for x in links for p in x)
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    rows = []
    for t, own in zip(texts, links):
        groups = plain_groups(t)
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        rows.append((sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(own.values()),
                     sum(n for p, n in own.items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in own.items()),
                     sha256(written.encode()).hexdigest() if groups else ""))
    return rows


ODD = [None, "", " ", "   ", "a  b", " a", "a ", "a\nb \tc", "a \n b", "<s> x </s> <|endoftext|>", "a▁b c", "▁", "　x y", "a\x00b", "日本語 🎉 naïve", "xa" + "a" * 4000,
       " " * 3000, "�", "it's 12345 don't", "\x1c a \x85 b\xa0 c", "the cat", "the cat", "<0x41> b"]
ALIGNER = al.Aligner(open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8").read(), al.sentencepiece.SentencePieceProcessor(
    model_file=f"{FOLDER}/piece_bpe_32k.model").serialized_model_proto())


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" ▁ab\n\t's1"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_groups_equal_those_of_the_whole_text(text):
    numbers, digests, *_ = ALIGNER.align([text])
    assert [*numbers[0].tolist(), digests[0]] == [x for i, x in enumerate(plain([text])[0]) if i not in (4, 5)]


def test_odd_rows_and_small_limits(spark, monkeypatch):
    monkeypatch.setattr(al, "TEXT_BYTES", 50)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, n_a string").repartition(3)
    out = al.align_tokens(df)
    assert out.columns == ["doc_id", *al.MEASURES]
    assert [tuple(r)[1:] for r in sorted(out.collect())] == plain(ODD)
    assert al.align_tokens(df.limit(0)).count() == 0


def test_runs_merge_in_steps(spark, monkeypatch):
    monkeypatch.setattr(al, "FAN_IN", 2)
    texts = [f"word{i % 7} and {'more ' * (i % 3)}text {i}" for i in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(12)
    assert [tuple(r)[1:] for r in sorted(al.align_tokens(df).collect())] == plain(texts)


def test_given_documents(spark, sf_small):
    texts = [r["text"] for r in spark.read.parquet(f"{sf_small}/documents.parquet").orderBy("doc_id").collect()]
    assert [tuple(r)[1:] for r in sorted(al.document_alignment(spark, sf_small).collect())] == plain(texts)
