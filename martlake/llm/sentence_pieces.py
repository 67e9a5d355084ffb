"""SentencePiece ids of whole texts by way of a table of distinct chunks.

In a vocabulary whose pieces never hold a space marker after another character,
no merge can cross from a word into the next marker. A text is then the joined
result of its chunks, each a run of markers and the word behind it. Natural text
repeats its words, so each task keeps a table of the chunks it has met, segments
every new chunk once, and looks the ids up again by position.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.arrays import add_fields, chunks

MARK = "▁"
CHUNK = re.compile(f"[ {MARK}]+[^ {MARK}]*")
TABLE_BYTES = 32 << 20
ENTRY_BYTES = 200  # of a short chunk with its ids in the table

DIGESTS = "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"


class ChunkTable:
    """Ids of marked words, segmented once each.

    The table is emptied before a slice of texts when it takes over ``most_bytes``,
    which bounds its memory and changes no result.
    """

    def __init__(self, model: bytes, most_bytes: int = TABLE_BYTES):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.most_bytes, self.held = most_bytes, 0
        self.end = self.model.eos_id()
        self.names = [str(i) for i in range(self.model.vocab_size())]
        self.table: dict[str, bytes] = {}
        if any(MARK in self.model.id_to_piece(i).lstrip(MARK) for i in range(self.model.vocab_size())):
            raise ValueError("the vocabulary has pieces that hold a space marker after another character")
        if self.model.decode(self.model.encode(" a  b ")) != " a  b ":
            raise ValueError("the model must keep all spaces and put one before each text")

    def _learn(self, new: list[str]) -> None:
        """Segments chunks not met before; the model itself puts the first marker back."""
        alone = [self.model.piece_to_id(MARK)]
        for chunk, ids in zip(new, self.model.encode([c[1:] for c in new], num_threads=1)):
            self.table[chunk] = array("i", ids or alone).tobytes()
        self.held += sum(ENTRY_BYTES + 6 * len(c) for c in new)

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of each text and one end id."""
        return map(np.ndarray.tolist, self._encode(texts))

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        split = [CHUNK.findall(" " + t) if t else [] for t in texts]
        if self.held > self.most_bytes:
            self.table.clear()
            self.held = 0
        if new := list({c for found in split for c in found} - self.table.keys()):
            self._learn(new)
        for found in split:
            yield np.frombuffer(b"".join([*map(self.table.__getitem__, found), array("i", [self.end]).tobytes()]), np.int32)

    def lists(self, texts: list[str]) -> pa.ListArray:
        """The ids of all texts as an Arrow column, never held as Python integers."""
        found = list(self._encode(texts))
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.array(np.concatenate(found)))

    def digest(self, texts: list[str]) -> Iterator[dict]:
        for ids in self.encode(texts):
            yield {"n_tokens": len(ids), "ids_sha256": hashlib.sha256(" ".join(map(self.names.__getitem__, ids)).encode()).hexdigest(),
                   "decoded_sha256": hashlib.sha256(self.model.decode(ids).encode()).hexdigest()}


def read_model(path: str | None = None) -> bytes:
    """A model file, by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_texts(df: DataFrame, text: str = "text", model_path: str | None = None) -> DataFrame:
    """Adds ``ids``: each text's piece ids and one end id. A null or empty text has the end id alone."""
    model = df.sparkSession.sparkContext.broadcast(read_model(model_path))

    @F.arrow_udf("struct<ids:array<int>>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = ChunkTable(model.value)
        for column in columns:
            ids = [table.lists(part.to_pylist()) for part in chunks(column) if len(part)]
            yield pa.StructArray.from_arrays([pa.concat_arrays(ids) if ids else pa.array([], pa.list_(pa.int32()))], ["ids"])

    return add_fields(df, encode(F.col(text)), ["ids"])


def decode_ids(df: DataFrame, ids: str = "ids", model_path: str | None = None) -> DataFrame:
    """Adds ``decoded``: the text of a column of ids; null ids give an empty text."""
    model = df.sparkSession.sparkContext.broadcast(read_model(model_path))

    @F.arrow_udf("struct<decoded:string>")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for column in columns:
            yield pa.StructArray.from_arrays([pa.array([pieces.decode(x or []) for x in column.to_pylist()], pa.string())], ["decoded"])

    return add_fields(df, decode(F.col(ids)), ["decoded"])


def token_digests(df: DataFrame, text: str = "text", model_path: str | None = None) -> DataFrame:
    """Adds the number of ids, and hashes of the ids and of the text that they decode to.

    The ids themselves stay in the task, so the result is small whatever the texts' length.
    """
    model = df.sparkSession.sparkContext.broadcast(read_model(model_path))

    @F.arrow_udf(DIGESTS)
    def digest(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = ChunkTable(model.value)
        for column in columns:
            yield pa.array([x for part in chunks(column) for x in table.digest(part.to_pylist())],
                           pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]))

    return add_fields(df, digest(F.col(text)), ["n_tokens", "ids_sha256", "decoded_sha256"])


def document_token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and round-trip hashes of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return token_digests(docs.select("doc_id", "text")).drop("text")
