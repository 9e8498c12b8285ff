"""Byte-level BPE encoding and decoding through a distinct-word table.

Spark splits each text into words; a word keeps the blank before it.  Each
task then encodes every distinct word once and joins the ids back by position
(see ``word_table``).  Decoding joins each id with its piece of bytes and glues
the pieces together.

Splitting is safe only where the tokenizer's own pattern always starts a new
match: before one blank that has no white space on either side.  Null texts
count as empty; empty texts have no tokens.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicast.llm.word_table import Words, WordTable, byte_of_char, slices

WORD_START = r"(?U)(?= \S)(?<=\S)"


def id_pieces(definition: str) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary."""
    parsed = json.loads(definition)
    byte_of = byte_of_char()
    pieces = {i: bytes(byte_of[c] for c in token) for token, i in parsed["model"]["vocab"].items()}
    pieces |= {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def encode_words(docs: DataFrame, doc_id: Column, text: Column, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids``: the token ids of each text."""
    return _per_text(docs, doc_id, text, tokenizer_file, "ids array<int>", lambda ids, ends, pieces: [
        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))])


def encode_digests(docs: DataFrame, doc_id: Column, text: Column, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of each text."""
    def digests(ids: np.ndarray, ends: np.ndarray, pieces: tuple[np.ndarray, pa.Array]) -> list[pa.Array]:
        numbers, parts = pieces
        spans = list(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True))
        # id-to-piece join for the whole batch; a text is a range of the bytes
        at = pa.array(ids, pa.int32())
        written, told = numbers.take(at), parts.take(at)
        return [pa.array(np.diff(ends), pa.int64()),
                pa.array([hashlib.sha256(_range(written, a, b)[:-1]).hexdigest() for a, b in spans]),
                pa.array([hashlib.sha256(_as_text(_range(told, a, b))).hexdigest() for a, b in spans])]

    return _per_text(docs, doc_id, text, tokenizer_file,
                     "n_tokens bigint, ids_sha256 string, decoded_sha256 string", digests)


def _range(parts: pa.Array, first: int, end: int) -> memoryview:
    """The bytes of ``parts[first:end]``, glued together."""
    offsets = np.frombuffer(parts.buffers()[1], np.int32)
    data = parts.buffers()[2]
    return memoryview(data)[offsets[first]:offsets[end]] if data is not None else memoryview(b"")


def _as_text(data: memoryview) -> bytes:
    """Ids may end inside a character; such bytes decode to a replacement mark."""
    return bytes(data).decode("utf-8", "replace").encode()


def _per_text(docs: DataFrame, doc_id: Column, text: Column, tokenizer_file: str, columns: str, finish) -> DataFrame:
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, pieces = WordTable(Words(shared.value)), id_pieces(shared.value)
        parts = (pa.array([b"%d," % i for i in range(len(pieces))]), pa.array(pieces))
        names = ["doc_id", *(c.split()[0] for c in columns.split(", "))]
        for batch in batches:
            for part in slices(batch, 1):
                words = part.column(1)
                counts = np.diff(words.offsets.to_numpy())
                ids, sizes = table.encode(words.flatten(), counts)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                yield pa.RecordBatch.from_arrays([part.column(0), *finish(ids, ends, parts)], names)

    words = docs.select(doc_id.alias("doc_id"), F.split(F.coalesce(text, F.lit("")), WORD_START).alias("words"))
    kind = words.schema["doc_id"].dataType.simpleString()
    return words.mapInArrow(run, f"doc_id {kind}, {columns}")
