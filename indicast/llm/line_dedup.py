"""Line deduplication through deletion neighbourhoods.

A line is removed when an earlier line (by document id, then line number) is
equal or at most one word edit away: one word replaced, inserted or left out.
Lines with fewer than MIN_WORDS words are removed only when an earlier line is
equal: one word is too large a part of them.  Blank lines stay.

Each longer line emits hashed variants: the line with a hole at each word and at each
gap.  Lines within one edit share a variant, and lines that share a variant are
within one edit, so each needs to meet only the earliest line of the variant;
the words are then compared.  An edit leaves the first or the last half of a
line as it was.  So holes in one half are needed only where another line shares
the other half, and lines that share neither half are left out.

Lines count as equal when the 128-bit digests of their words are.

Lines end at a line feed; words are separated by blanks.  Null texts have
no lines.  Rows that repeat a document id are one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicast.llm.common import let, stored

MIN_WORDS = 5
STRIDE = 16


def _words(line: Column) -> Column:
    return F.filter(F.split(line, " "), lambda w: w != "")


def _runs(hashes: Column) -> Column:
    """Hashes of the first 0, STRIDE, 2 * STRIDE ... words."""
    starts = F.sequence(F.lit(0), F.floor(F.size(hashes) / STRIDE).cast("int"))
    return F.aggregate(starts, F.array(F.lit(0).cast("long")), lambda acc, b: F.concat(
        acc, F.array(F.xxhash64(F.element_at(acc, -1), F.slice(hashes, b * STRIDE + 1, STRIDE)))))


def _first(hashes: Column, runs: Column, n: Column) -> Column:
    """A hash of the first ``n`` words."""
    block = F.floor(n / STRIDE).cast("int")
    return F.xxhash64(F.get(runs, block), F.slice(hashes, block * STRIDE + 1, n - block * STRIDE))


def _both_ways(words: Column, use) -> Column:
    """``use(first, last, n)``: hashes of the first and of the last words."""
    def with_hashes(h: Column) -> Column:
        return let(F.struct(h.alias("h"), F.reverse(h).alias("r"), _runs(h).alias("hr"), _runs(F.reverse(h)).alias("rr")),
                   lambda s: use(lambda n: _first(s["h"], s["hr"], n), lambda n: _first(s["r"], s["rr"], n), F.size(s["h"])))

    return let(F.transform(words, lambda w: F.xxhash64(w)), with_hashes)


def half_keys(hashes: Column) -> Column:
    """Keys of which lines within one edit share at least one.

    Keys of first halves are at even places, those of last halves at odd ones.
    """
    def keys(k: Column) -> list[Column]:
        return [F.xxhash64(F.lit("first"), F.slice(hashes, F.lit(1), k)), F.xxhash64(F.lit("last"), F.slice(hashes, -k, k))]

    half = F.floor(F.size(hashes) / 2).cast("int")
    return F.when(F.size(hashes) % 2 == 0, F.array(*keys(half))).otherwise(F.array(*keys(half), *keys(half + 1)))


def variants(words: Column, first_shared: Column, last_shared: Column) -> Column:
    """The line with a hole at each word and at each gap, hashed.

    Holes in the last half need a shared first half, and the other way round.
    """
    def holes(first, last, n: Column) -> Column:
        at = F.filter(F.sequence(F.lit(0), n), lambda i: (
            first_shared & (i >= F.floor(n / 2))) | (last_shared & (i <= F.ceil(n / 2))))
        gaps = F.transform(at, lambda i: F.xxhash64(i, first(i), last(n - i)))
        cuts = F.transform(F.filter(at, lambda i: i < n), lambda i: F.xxhash64(i, first(i), last(n - 1 - i)))
        return F.array_distinct(F.concat(gaps, cuts))

    return _both_ways(words, holes)


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether two arrays of words differ in one word at most."""
    same = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    rest = lambda words, start: F.slice(words, F.greatest(start, F.lit(1)).cast("int"), F.greatest(F.size(words), F.lit(1)))
    return let(same, lambda p: (p == 0) | (rest(a, p + 1) == rest(b, p + 1))
               | (rest(a, p) == rest(b, p + 1)) | (rest(a, p + 1) == rest(b, p)))


def repeated_lines(docs: DataFrame, doc_id: Column, text: Column) -> DataFrame:
    """``doc_id, n_lines, removed``: the line numbers (from 0) to leave out."""
    lines = docs.select(doc_id.alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("line", "text"))
    keyed = let(_words(F.col("text")), lambda words: F.when(has_text(F.col("text")), F.struct(
        F.unhex(F.md5(F.array_join(words, " "))).alias("whole"),
        F.when(F.size(words) >= MIN_WORDS, let(F.transform(words, lambda w: F.xxhash64(w)), half_keys)).alias("halves"))))
    slim = stored(lines.select("doc_id", "line", keyed.alias("k")), "lines").where("k is not null").select(
        "doc_id", "line", "k.whole", "k.halves")
    place = F.struct("doc_id", "line")
    earliest_line = slim.groupBy("whole").agg(
        F.min(F.struct("doc_id", "line", "halves")).alias("e"), F.count(F.lit(1)).alias("copies"))
    texts = stored(earliest_line.select(
        "whole", F.struct("e.doc_id", "e.line").alias("first"), "e.halves", "copies"), "distinct-lines")
    distinct = texts.select("whole", "first", "copies")

    # lines that share a half with another line, as they first occur
    halves = texts.select("whole", F.posexplode("halves").alias("side", "half"))
    shared = stored(halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half"), "shared-halves")
    close = halves.join(shared, "half").groupBy("whole").agg(
        F.max(F.col("side") % 2 == 0).alias("first_shared"), F.max(F.col("side") % 2 == 1).alias("last_shared"))
    firsts = distinct.join(close, "whole").select("first.doc_id", "first.line", "whole", "first_shared", "last_shared")
    chosen = stored(lines.join(firsts, ["doc_id", "line"]).select(
        "whole", place.alias("place"), "first_shared", "last_shared", _words(F.col("text")).alias("words")), "close-lines")

    # most holes belong to one line only, so no more than their hashes is shuffled to find the others
    holes = chosen.select("whole", F.explode(
        variants(F.col("words"), F.col("first_shared"), F.col("last_shared"))).alias("variant"))
    common = stored(holes.groupBy("variant").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("variant"), "common-variants")
    meeting = stored(holes.join(common, "variant").join(chosen.select("whole", "place"), "whole"), "meeting-lines")
    earliest = stored(meeting.groupBy("variant").agg(F.min(F.struct("place", "whole")).alias("e")), "earliest-lines")
    pairs = meeting.select("whole", "variant").join(earliest, "variant").where("e.whole <> whole").groupBy("whole").agg(F.min("e").alias("e"))
    other = chosen.select(F.col("whole").alias("other"), F.col("words").alias("other_words"))
    near = (pairs.select("whole", F.col("e.whole").alias("other")).join(chosen, "whole").join(other, "other")
            .where(within_one_edit(F.col("words"), F.col("other_words"))).select("whole").distinct())

    # stored, so that Spark can broadcast a short list and split the copies of a common line
    judged = stored(distinct.join(near.withColumn("near", F.lit(True)), "whole", "left").where(
        F.col("near") | (F.col("copies") > 1)).select("whole", "first", "near"), "repeated-lines")
    removed = (slim.select("doc_id", "line", "whole").join(judged, "whole")
               .where(F.col("near") | (place != F.col("first")))
               .groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("removed")))
    counted = docs.select(doc_id.alias("id"), F.coalesce(F.size(F.split(text, "\n")), F.lit(0)).alias("n"))
    return counted.join(removed, F.col("id").eqNullSafe(F.col("doc_id")), "left").select(
        F.col("id").alias("doc_id"), F.when(F.col("n") < 0, 0).otherwise(F.col("n")).cast("long").alias("n_lines"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines whose numbers are in ``removed``."""
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(removed, i))
    return F.when(F.size(removed) > 0, F.array_join(kept, "\n")).otherwise(text)


def has_text(text: Column) -> Column:
    """Whether anything but white space is in ``text``."""
    return text.rlike(r"\S")
