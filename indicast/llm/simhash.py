"""SimHash near-duplicates by exact tiled comparison.

Every text gets a 64-bit fingerprint of its word shingles.  Fingerprints that
differ in at most ``radius`` bits are linked, and links join into components.

Two fingerprints within the radius agree in at least two of radius + 2 blocks of
bits, so each is compared only with those that share two blocks.  Those form a
tile, ordered by population count: a fingerprint is held against the ones
behind it with numpy exclusive-or and bit counts until the population counts
differ by more than the radius.  Two blocks that more than TILE fingerprints
share are cut into tiles by population count, and only pairs of tiles whose
counts are within the radius meet.  A tile reports a spanning tree
of its links, never all pairs.

Null texts count as empty.  Texts without words have fingerprint zero and link
like any other.  Equal fingerprints are one node, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicast.llm.common import stored
from indicast.llm.components import connected_components

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
TILE = 4096
BITS = 64


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of one text."""
    import xxhash

    found = (text or "").encode().lower().split()       # ASCII letters and white space only
    if not found:
        return 0
    parts = [found[i:] for i in range(words)] if len(found) >= words else [[w] for w in found]
    shingles = map(b" ".join, zip(*parts, strict=False))
    n = max(1, len(found) - words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, 1 << 16):                   # bounded memory for long texts
        block = hashes[start:start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, doc_id: Column, text: Column, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp``: one row per input row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fp"])

    rows = docs.select(doc_id.alias("doc_id"), text.alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fp bigint")


def _spanning_links(tile: np.ndarray, side: np.ndarray, fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of one tile, enough to connect all that are linked.

    Rows are ordered by tile and population count.  ``side`` tells the two
    tiles of a pair apart (0 and 1); rows of side 2 meet each other.
    """
    ones = np.bitwise_count(fps).astype(np.int64)
    root = np.arange(len(fps))
    rows = np.arange(len(fps))
    a_out, b_out = [], []
    step = 1
    while True:
        rows = rows[rows + step < len(fps)]
        near = (tile[rows] == tile[rows + step]) & (ones[rows + step] - ones[rows] <= radius)
        rows = rows[near]                                # all rows further behind differ even more
        if not len(rows):
            break
        other = rows + step
        hit = (np.bitwise_count(fps[rows] ^ fps[other]) <= radius) & (root[rows] != root[other])
        hit &= (side[rows] != side[other]) | (side[rows] == 2)
        if hit.any():
            for a, b in zip(rows[hit].tolist(), other[hit].tolist(), strict=True):
                while root[a] != a:
                    a = root[a]
                while root[b] != b:
                    b = root[b]
                if a != b:
                    root[max(a, b)] = min(a, b)
                    a_out.append(a)
                    b_out.append(b)
            while not np.array_equal(root, up := root[root]):
                root = up
        step += 1
    return fps[a_out].view(np.int64), fps[b_out].view(np.int64)


def block_masks(radius: int) -> list[int]:
    """The bits (signed) of each two of ``radius`` + 2 blocks."""
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    return [m - (m >> BITS - 1 << BITS) for m in (a | b for a, b in combinations(blocks, 2))]


def near_links(nodes: DataFrame, radius: int = RADIUS, tile_rows: int = TILE) -> DataFrame:
    """``a, b``: links that connect all distinct ``fp`` within ``radius`` bits."""
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(mask))) for i, mask in enumerate(block_masks(radius))])
    keyed = nodes.select("fp", F.bit_count("fp").alias("ones"), F.explode(keys).alias("block"))
    shared = keyed.groupBy("block").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = keyed.join(shared, "block")
    one_tile = rows.where(F.col("n") <= tile_rows).select(F.col("block").alias("tile"), "ones", "fp", F.lit(2).alias("side"))
    # Large blocks: tiles of one population count, in parts of bounded size.
    parts = F.ceil(F.col("n") / F.lit(4 * tile_rows)).cast("int")
    large = rows.where(F.col("n") > tile_rows).withColumn("parts", parts).withColumn(
        "part", F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int"))
    low_side = large.select("*", F.explode(F.sequence(F.lit(0), F.lit(radius))).alias("up")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("partner")).select(
        F.xxhash64("block", "ones", "part", F.col("ones") + F.col("up"), "partner").alias("tile"), "ones", "fp",
        F.when((F.col("up") == 0) & (F.col("part") == F.col("partner")), 2).otherwise(0).alias("side"))
    high_side = large.select("*", F.explode(F.sequence(F.lit(0), F.lit(radius))).alias("down")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("partner")).where(
        (F.col("down") > 0) | (F.col("part") != F.col("partner"))).select(
        F.xxhash64("block", F.col("ones") - F.col("down"), "partner", "ones", "part").alias("tile"), "ones", "fp",
        F.lit(1).alias("side"))
    tiles = one_tile.union(low_side).union(high_side).repartition("tile").sortWithinPartitions("tile", "ones")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = [np.zeros(0, np.int64)] * 3
        for batch in _and_end(batches):
            if batch is not None:
                kept = [np.concatenate([k, batch.column(c).to_numpy()]) for k, c in zip(kept, ("tile", "fp", "side"), strict=True)]
                if len(kept[0]) < 1 << 16:
                    continue
            tile, fp, side = kept
            # the last tile may go on in the next batch
            end = len(tile) if batch is None else int(np.flatnonzero(tile != tile[-1])[-1]) + 1 if tile[0] != tile[-1] else 0
            if end:
                a, b = _spanning_links(tile[:end], side[:end], fp[:end].view(np.uint64), radius)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
                kept = [k[end:] for k in kept]

    return tiles.select("tile", "fp", F.col("side").cast("bigint").alias("side")).mapInArrow(compare, "a bigint, b bigint")


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, doc_id: Column, text: Column, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fp, component_id``: the smallest id that links lead to."""
    rows = stored(fingerprints(docs, doc_id, text, words), "fingerprints")
    nodes = rows.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = stored(connected_components(near_links(nodes.select("fp"), radius)), "components")
    rooted = nodes.join(roots, nodes["fp"] == roots["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(rooted.join(smallest, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def fingerprint_report(found: DataFrame) -> DataFrame:
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
