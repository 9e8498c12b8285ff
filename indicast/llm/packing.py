"""Best-fit packing of tokenised documents into fixed-length sequences.

How many pieces there are of each length decides the packing, and there are at
most CAPACITY lengths.  So the bins are planned from that histogram, whose
size does not depend on the corpus, and each piece then looks up its place by
its rank among the pieces of its length.

Pieces above a third of the capacity come first: each is matched with the
largest other one that still fits, so at most two share a bin.  Shorter pieces
then go, longest first, where they leave the smallest gap.

A document is its token ids and one closing id 0; null texts count as empty,
so every row has at least one piece.  Only documents longer than the capacity
are cut.  Repeated rows are packed one by one.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicast.llm.common import stored
from indicast.llm.word_table import Words, WordTable, slices

CAPACITY = 2048
CELLS = 256
PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint"


def split_words(texts: pa.Array) -> pa.Array:
    """The words of each text, for a tokenizer that ignores case and white space.

    Special tokens such as ``<|endoftext|>`` count in lower case only, so texts
    that may hold one keep their case.
    """
    lower = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
    return pc.split_pattern(pc.replace_substring(lower, "\n", " "), " ")


def token_pieces(docs: DataFrame, doc_id: Column, text: Column, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: the pieces of each text."""
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(Words(shared.value))
        for batch in batches:
            split = pa.RecordBatch.from_arrays([batch.column(0), split_words(batch.column(1))], ["doc_id", "words"])
            for part in slices(split, 1):
                words = part.column(1)
                ids, sizes = table.encode(words.flatten(), np.diff(words.offsets.to_numpy()))
                yield _cut(part.column(0), ids.astype("<u4"), sizes, capacity)

    texts = docs.select(doc_id.alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {PIECES}")


def _cut(doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int) -> pa.RecordBatch:
    data, closing = memoryview(ids).cast("B"), bytes(4)
    owner, piece, start, length, crc = [], [], [], [], []
    at = 0
    for row, size in enumerate(sizes.tolist()):
        for k, first in enumerate(range(0, size + 1, capacity)):
            last = min(first + capacity, size + 1)
            code = zlib.crc32(data[4 * (at + first):4 * (at + min(last, size))])
            owner.append(row)
            piece.append(k)
            start.append(first)
            length.append(last - first)
            crc.append(zlib.crc32(closing, code) if last > size else code)
        at += size
    return pa.RecordBatch.from_arrays(
        [doc_ids.take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
         pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
        ["doc_id", "piece", "start", "length", "ids_crc32"])


def plan_bins(counts: dict[int, int], capacity: int = CAPACITY) -> dict[int, list[tuple[int, int, int, int]]]:
    """For each length, where its pieces go: (first rank, per bin, first bin, offset).

    From the first rank on, each bin takes ``per bin`` pieces of the length,
    one after the other, and bins follow each other.
    """
    places: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    used: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)   # free room -> runs of bins (first, how many)
    bins = 0

    def put(length: int, each: int, first: int, n: int, offset: int) -> None:
        places[length].append((used[length], each, first, offset))
        used[length] += each * n

    left = {x: n for x, n in counts.items() if 3 * x > capacity and n}
    order = sorted(left)
    while order:
        a = order[-1]
        # the largest partner that fits; the same length needs two pieces
        i = bisect_left(order, capacity - a + 1) - 1
        if i >= 0 and order[i] == a and left[a] == 1:
            i -= 1
        if i < 0:
            n, b = left[a], 0
        else:
            b = order[i]
            n = left[a] // 2 if a == b else min(left[a], left[b])
        put(a, 1, bins, n, 0)
        left[a] -= n
        if b:
            put(b, 1, bins, n, a)
            left[b] -= n
        gaps[capacity - a - b].append((bins, n))
        bins += n
        order = [x for x in order if left[x]]

    open_ = sorted(g for g in gaps if g)
    for x in sorted((x for x, n in counts.items() if 3 * x <= capacity and n), reverse=True):
        n = counts[x]
        while n:
            i = bisect_left(open_, x)
            if i == len(open_):
                run, gap = (bins, -(-n // (capacity // x))), capacity
                bins += run[1]
            else:
                gap = open_[i]
                run = gaps[gap].pop()
                if not gaps[gap]:
                    open_.pop(i)
            first, many = run
            each = min(n, gap // x)
            take = min(many, n // each)
            put(x, each, first, take, capacity - gap)
            n -= each * take
            for room, start, rest in ((gap - each * x, first, take), (gap, first + take, many - take)):
                if rest and room:
                    if not gaps[room]:
                        insort(open_, room)
                    gaps[room].append((start, rest))
    return places


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence and the offset each one goes to.

    ``pieces`` must be stored: it is read three times.
    """
    spread = pieces.withColumn("cell", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(CELLS)).cast("int"))
    cells = spread.groupBy("length", "cell").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    shared = pieces.sparkSession.sparkContext.broadcast(
        {x: tuple(np.array(c, np.int64) for c in zip(*rows, strict=True)) for x, rows in plan_bins(counts, capacity).items()})

    # A length may hold a third of all pieces: it is ranked in CELLS parts.
    before = Window.partitionBy("length").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select("length", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    in_cell = F.row_number().over(Window.partitionBy("length", "cell").orderBy("doc_id", "piece"))
    ranked = spread.withColumn("in_cell", in_cell).join(offsets, ["length", "cell"]).select(
        *pieces.columns, (F.col("before") + F.col("in_cell") - 1).alias("rank"))

    columns = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            order = np.argsort(length, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
                if len(rows):
                    x = int(length[rows[0]])
                    ranks, each, first, at = shared.value[x]
                    i = np.searchsorted(ranks, rank[rows], side="right") - 1
                    behind = rank[rows] - ranks[i]
                    sequence[rows] = first[i] + behind // each[i]
                    offset[rows] = at[i] + behind % each[i] * x
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)],
                                             [*columns, "sequence_id", "offset"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, doc_id: Column, text: Column, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise, cut and pack: one row per piece."""
    return pack(stored(token_pieces(docs, doc_id, text, tokenizer_file, capacity), "token-pieces"), capacity)
