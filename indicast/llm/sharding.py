"""Minimax contiguous sharding.

Equal texts form one atomic group.  The groups stand in a fixed order, and the
smallest shard capacity is sought for which a greedy left-to-right fill needs
no more than the wanted number of shards; the order is then cut there.

The order is never gathered in one place.  The driver sees a histogram of
group sizes along the order: 4,096 ranges at first, and then finer ranges only
where a cut may fall, until each cut lies between two single groups.  Both
steps of the search read the histogram, so their work does not grow with the
number of documents.

Null texts have no bytes and share a group with empty texts.  Repeated rows
keep a place each.  An empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicast.llm.common import stored

FIRST_SHIFT = 52     # 4,096 ranges of a 64-bit key
STEP_BITS = 8        # a range that is looked into splits in 256
LARGE_PER_SHARD = 1000
CELLS = 1024


@dataclass(frozen=True)
class Segment:
    """A run of groups in order: one large group, or a range of hash keys."""

    size: int
    groups: int
    key: int
    shift: int = 0

    @property
    def splittable(self) -> bool:
        return self.groups > 1 and self.shift > 0


class Order:
    """Segments with running totals, and greedy fills over them."""

    def __init__(self, segments: list[Segment]):
        self.segments = segments
        self.ends = []
        total = 0
        for s in segments:
            total += s.size
            self.ends.append(total)
        self.total = total

    def fill(self, capacity: int, shards: int, hopeful: bool) -> list[int]:
        """Where each shard ends, in bytes from the start.

        A shard that would end inside a segment ends before it; if ``hopeful``
        and the segment can be split, it is taken to end exactly when full.
        """
        at, cuts = 0, []
        for _ in range(shards):
            reach = at + capacity
            i = bisect_right(self.ends, reach)
            if i == len(self.ends):
                at = self.total
            elif hopeful and self.segments[i].splittable:
                at = reach
            else:
                at = max(at, self.ends[i - 1] if i else 0)
            cuts.append(at)
        return cuts

    def smallest(self, shards: int, hopeful: bool) -> int:
        low, high = -(-self.total // shards), self.total
        while low < high:
            mid = (low + high) // 2
            if self.fill(mid, shards, hopeful)[-1] >= self.total:
                high = mid
            else:
                low = mid + 1
        return low


def _cut(groups: DataFrame, large: int, shards: int) -> tuple[int, Order, list[int]]:
    """The smallest feasible capacity, the order it was found on, and the cuts."""
    big = [Segment(r["size"], 1, r["key"]) for r in groups.where(F.col("size") > large)
           .orderBy(F.desc("size"), "key").collect()]
    small = groups.where(F.col("size") <= large)

    def histogram(rows: DataFrame, shift: int) -> list[Segment]:
        found = rows.groupBy(F.shiftright("key", shift).alias("range")).agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("groups")).orderBy("range").collect()
        return [Segment(r["size"], r["groups"], r["range"] << shift, shift) for r in found]

    segments = big + histogram(small, FIRST_SHIFT)
    while True:
        order = Order(segments)
        least, most = order.smallest(shards, True), order.smallest(shards, False)
        spans = list(zip(order.fill(least, shards, False), order.fill(most, shards, True), strict=True))
        start = lambda i: order.ends[i] - segments[i].size
        open_ = {i for a, b in spans for i in range(max(0, bisect_right(order.ends, a)), len(segments))
                 if start(i) <= b and segments[i].splittable} if least < most else set()
        if not open_:
            return most, order, order.fill(most, shards, False)
        finer: dict[int, list[Segment]] = {}
        for shift in {segments[i].shift for i in open_}:
            wanted = [segments[i].key >> shift for i in open_ if segments[i].shift == shift]
            for s in histogram(small.where(F.shiftright("key", shift).isin(wanted)), max(0, shift - STEP_BITS)):
                finer.setdefault(s.key >> shift << shift, []).append(s)
        segments = [x for i, s in enumerate(segments) for x in (finer[s.key] if i in open_ else [s])]


def shard_documents(docs: DataFrame, doc_id: Column, text: Column, shards: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot``: one row per input row."""
    filled = F.coalesce(text, F.lit(""))
    rows = stored(docs.select(
        doc_id.alias("doc_id"), (F.octet_length(filled) + 1).cast("long").alias("size"),
        F.crc32(filled).alias("text_crc32"), F.xxhash64(filled).alias("key")), "shard-sizes")
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("size")), "shard-groups")
    total = groups.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("n")).first()["n"]
    # at most shards * LARGE_PER_SHARD groups can be larger than this
    large = max(1, total // (shards * LARGE_PER_SHARD))
    _, order, cuts = _cut(groups, large, shards)

    # first segment of each later shard
    firsts = [order.segments[i] for c in cuts if (i := bisect_right(order.ends, c)) < len(order.segments)]
    n_large = sum(1 for s in order.segments if s.size > large and s.groups == 1 and s.shift == 0)
    in_large = {id(s) for s in order.segments[:n_large]}
    count = lambda tests: sum((t.cast("int") for t in tests), F.lit(0))
    key, size = F.col("key"), F.col("size")
    large_shard = count((size < s.size) | ((size == s.size) & (key >= s.key)) for s in firsts if id(s) in in_large)
    small_shard = count([F.lit(True) for s in firsts if id(s) in in_large]
                        + [key >= s.key for s in firsts if id(s) not in in_large])
    placed = groups.where(size > large).select("key", large_shard.alias("large_shard"))
    out = rows.join(F.broadcast(placed), "key", "left").select(
        "doc_id", "size", "text_crc32", F.coalesce("large_shard", small_shard).alias("shard"),
        F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(CELLS)).cast("int").alias("cell"))
    # slots: each shard is numbered in CELLS parts, shifted by the parts before
    cells = out.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32"))
    return (out.withColumn("rank", rank).join(F.broadcast(offsets), ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("rank") - 1).alias("slot")))
