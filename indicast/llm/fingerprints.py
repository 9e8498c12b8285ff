"""Document fingerprints from closed syncmers.

A text is a sequence of words, separated by blanks.  A run of K words is a closed syncmer when the
smallest hash among its inner word pairs lies at its first or last pair.  That
depends on the run alone, so an edit changes only the anchors whose words it
touches, and equal passages carry equal anchors at shifted positions.

Likeness is the share of common anchors among all distinct ones of two texts.
An anchor is common when both texts hold its hash and another common anchor is
shifted as far; one that kept its place, or is the only one of a text, needs no
other.  Hashes that occur again are compared where they first occur.

The printed fingerprint is short: the SKETCH smallest distinct hashes.  Texts
without a closed syncmer have one anchor: all their words.  Null texts count as
empty; empty texts have no anchors and are alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicast.llm.common import let

K = 5
SKETCH = 64
ROWS_PER_RANGE = 256
MAX_RANGES = 100_000


def anchors(text: Column) -> Column:
    """Closed syncmers of ``text`` as (position in words, hash)."""
    words = F.transform(F.filter(F.split(text, " "), lambda w: w != ""), lambda w: F.xxhash64(w))
    whole = lambda ws: F.transform(F.filter(F.array(ws), lambda w: F.size(w) > 0), lambda w: _anchor(F.lit(0), w))
    return let(words, lambda ws: let(
        F.when(F.size(ws) >= K, let(F.zip_with(ws, F.slice(ws, 2, F.size(ws)), lambda a, b: F.xxhash64(a, b)), _syncmers)),
        lambda found: F.when(F.size(found) > 0, found).otherwise(whole(ws))))


def _anchor(position: Column, *hashes: Column) -> Column:
    return F.struct(position.alias("position"), F.xxhash64(*hashes).alias("hash"))


def _syncmers(pairs: Column) -> Column:
    """From the hash of each two adjacent words (the last one has no partner)."""
    inner = lambda i, j: F.get(pairs, i + j)
    runs = F.sequence(F.lit(0), F.size(pairs) - K)
    closed = F.filter(runs, lambda i: F.least(inner(i, 0), inner(i, K - 2)) <= F.least(*[inner(i, j) for j in range(1, K - 2)]))
    return F.transform(closed, lambda i: _anchor(i, inner(i, 0), inner(i, 2), inner(i, K - 2)))


def sketch(found: Column) -> Column:
    """The smallest distinct anchor hashes, 32 bits each."""
    short = F.transform(found, lambda a: a["hash"].bitwiseAND(0xFFFFFFFF))
    return F.slice(F.array_sort(F.array_distinct(short)), 1, SKETCH)


def as_hex(sketched: Column) -> Column:
    return F.array_join(F.transform(sketched, lambda h: F.lower(F.lpad(F.hex(h), 8, "0"))), "")


def _shifts(a: Column, b: Column) -> Column:
    """How far each hash of both texts is shifted between its first places."""
    def of(found: Column, side: int) -> Column:
        return F.transform(found, lambda x: F.struct(x["hash"].alias("hash"), F.lit(side).alias("side"), x["position"].alias("position")))

    def first(places: Column) -> Column:
        again = lambda x, y: (x["hash"] == y["hash"]) & (x["side"] == y["side"])
        return F.filter(places, lambda x, i: ~F.coalesce(again(x, F.get(places, i - 1)), F.lit(False)))

    def between(places: Column) -> Column:
        shift = lambda x, y: F.when(x["hash"] == y["hash"], y["position"] - x["position"])
        return F.filter(F.transform(places, lambda x, i: shift(x, F.get(places, i + 1))), lambda s: s.isNotNull())

    return let(let(F.sort_array(F.concat(of(a, 0), of(b, 1))), first), between)


def _consistent(shifts: Column) -> Column:
    """How many shifts are 0 or occur again."""
    equal = lambda x, y: F.coalesce(x == y, F.lit(False))
    again = let(F.sort_array(shifts), lambda s: F.filter(
        s, lambda x, i: (x == 0) | equal(x, F.get(s, i - 1)) | equal(x, F.get(s, i + 1))))
    return F.size(again)


def likeness(a: Column, b: Column) -> Column:
    """Share of common anchors among all distinct anchors of both."""
    def share(h: Column) -> Column:
        n, m = F.size(h["a"]), F.size(h["b"])
        common = F.when(F.arrays_overlap(h["a"], h["b"]), let(_shifts(a, b), lambda s: F.when(
            F.least(n, m) == 1, F.size(s)).otherwise(_consistent(s)))).otherwise(0)
        return F.when(n + m == 0, 1.0).otherwise(let(common, lambda c: c / (n + m - c)))

    hashes = lambda found: F.array_distinct(F.transform(found, lambda x: x["hash"]))
    return let(F.struct(hashes(a).alias("a"), hashes(b).alias("b")), share)


def range_limits(docs: DataFrame, doc_id: Column, ranges: int) -> list[int]:
    """Ids that cut the rows into ``ranges`` parts of similar size, in order."""
    if ranges < 2:
        return []
    parts = [i / ranges for i in range(1, ranges)]
    found = docs.select(doc_id.cast("double").alias("id")).approxQuantile("id", parts, 0.25 / ranges)
    return sorted({min(int(x), (1 << 63) - 1) for x in found})


def _range_of(doc_id: Column, limits: list[int]) -> Column:
    """How many of the ordered ``limits`` are not above the id, by halving."""
    if not limits:
        return F.lit(0)
    ordered = F.split(F.lit(",".join(map(str, limits))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(limits).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(ordered, at + step - 1) <= doc_id, at + step).otherwise(at))


def with_next(docs: DataFrame, doc_id: Column, carried: list[str]) -> DataFrame:
    """``docs`` plus ``next``: the carried columns of the row with the next id.

    The last row gets the first one's.  Ids are cut into ranges of similar
    numbers of rows, each ordered on its own; the first row of a range is also lent to the range before it,
    so the rows are shuffled once and no task orders them all.  Null ids come
    first, repeated ids in the order of the carried columns.
    """
    low, n = docs.agg(F.min(doc_id), F.count(F.lit(1))).first()
    low = (low or 0) - 1
    limits = range_limits(docs, doc_id, min(n // ROWS_PER_RANGE + 1, MAX_RANGES))
    keyed = docs.withColumn("__id", F.coalesce(doc_id, F.lit(low)).cast("long")).withColumn(
        "__range", _range_of(F.col("__id"), limits))
    # one row per range, at most MAX_RANGES: small enough to order and broadcast
    firsts = keyed.groupBy("__range").agg(F.min("__id").alias("__id"))
    ring = Window.orderBy("__range")
    whole = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lenders = firsts.select("__id", F.coalesce(
        F.lag("__range").over(ring), F.last("__range").over(whole)).alias("__borrower"))
    lent = keyed.join(F.broadcast(lenders), "__id").withColumn("__range", F.col("__borrower")).drop("__borrower")
    both = keyed.withColumn("__lent", F.lit(False)).unionByName(lent.withColumn("__lent", F.lit(True)))
    order = Window.partitionBy("__range").orderBy("__lent", "__id", *carried)
    return (both.withColumn("next", F.lead(F.struct(*carried)).over(order))
            .where(~F.col("__lent")).drop("__id", "__range", "__lent"))


def fingerprint_edits(docs: DataFrame, doc_id: Column, text: Column) -> DataFrame:
    """Fingerprints of each text and of an edited copy, and their likeness.

    The edited copy has the last quarter of its characters replaced by the
    first as many of the next document.
    """
    base = docs.select(doc_id.alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    paired = with_next(base, F.col("doc_id"), ["text"])
    n = F.length("text")
    tail = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - tail), F.substring(F.col("next.text"), F.lit(1), tail))
    out = paired.select("doc_id", n.cast("long").alias("n_chars"), "text", F.col("next.text").alias("next"), edited.alias("edited"))
    out = out.select("doc_id", "n_chars", "edited", anchors(F.col("text")).alias("found"),
                     anchors(F.col("next")).alias("next_found"), anchors(F.col("edited")).alias("edited_found"))
    return out.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_hex(sketch(F.col("found"))).alias("fingerprint"), as_hex(sketch(F.col("edited_found"))).alias("edited_fingerprint"),
        likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
        likeness(F.col("found"), F.col("next_found")).alias("near_next"))
