"""Removal of repeated passages, byte by byte, through merged suffix orders.

A byte is removed when a string of WIDTH bytes that covers it also starts
earlier: in a document with a smaller id, or before it in the same document.

Every string of WIDTH bytes holds at least one anchor, a run of ANCHOR bytes
whose hash is the smallest around it, and equal strings hold equal anchors.  So
only the surroundings of anchors that occur more than once are looked at.  Equal
surroundings are first reduced to their earliest occurrence, within each task
before the shuffle and then in all; the others are removed whole.  The differing
ones are dealt out by anchor.  Those that share too few bytes around the anchor
with any other are left out, and the suffixes of the rest are ordered in shards: each shard sorts its own and keeps the Burrows-Wheeler
transform.  The shards' orders are then merged by refining their interleave
symbol by symbol from the transforms alone.  In the end, suffixes whose next
WIDTH bytes are equal lie in one interval, and all but the earliest of an
interval start a repeated string.

An anchor with very many differing surroundings would not fit one task.  Its
strings of WIDTH bytes are compared one by one instead, by digests of 128 bits:
the earliest place of each digest is found in parts, and all others repeat it.

Null texts count as empty.  Rows that repeat a document id are one document;
rows without an id come first.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicast.llm.common import stored, stored_by

WIDTH = 100
ANCHOR = 32              # a power of two
REACH = WIDTH - ANCHOR   # how far a string of WIDTH bytes extends beyond its anchor
SIDE = REACH // 4
STEP = 4                 # bytes in a symbol; divides WIDTH
SHARD_STRINGS = 256
BATCH_STRINGS = 2_000    # compared together: few enough to stay in the processor's cache
MOST_STRINGS = 20_000    # of one anchor
BATCH_ANCHORS = 200_000


def _sliding(op, values: np.ndarray, width: int) -> np.ndarray:
    """``op`` (minimum or maximum) over each ``width`` neighbouring values."""
    size, out = 1, values
    while 2 * size <= width:
        out = op(out[:-size], out[size:])
        size *= 2
    rest = width - size
    return op(out[:len(out) - rest], out[rest:]) if rest else out


def _low(at: np.ndarray) -> np.ndarray:
    """Where the surroundings of anchors begin."""
    return np.maximum(0, at - REACH)


def anchors(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """``anchor, key, at, size`` of each anchor of one text of bytes.

    The surroundings hold every string of WIDTH bytes around the anchor.  They
    begin REACH bytes before ``at``, where the anchor starts, or with the text,
    and end ``size`` bytes after it.  ``key`` is their hash.
    """
    if len(data) < WIDTH:
        return (np.zeros(0, np.int64),) * 4
    h = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    size, odd = 1, 0xBF58476D1CE4E5B9
    while size < ANCHOR:
        h = h[:-size] * np.uint64(odd) + h[size:]
        odd = odd * odd % (1 << 64)
        size *= 2
    twice = h[:-size] * np.uint64(odd) + h[size:]
    h = h ^ h >> np.uint64(31)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    around = REACH + 1
    least = _sliding(np.minimum, h, around)
    edge = np.zeros(around - 1, np.uint64)
    chosen = np.flatnonzero(h == _sliding(np.maximum, np.concatenate([edge, least, edge]), around))
    low, high = _low(chosen), np.minimum(len(data), chosen + WIDTH)
    # three overlapping runs of 2 * ANCHOR bytes cover the surroundings
    key = (high - low).astype(np.uint64)
    for start in (low, (low + high - 2 * ANCHOR) // 2, high - 2 * ANCHOR):
        key = (key ^ key >> np.uint64(29) ^ twice[start]) * np.uint64(0x94D049BB133111EB)
    return h[chosen].view(np.int64), key.view(np.int64), chosen, high - chosen


def _sorted_shard(strings: list[bytes]) -> tuple[np.ndarray, ...]:
    """``symbol, before, which, start`` of each suffix of one shard, in order.

    ``symbol`` is the shard's Burrows-Wheeler transform with symbols of STEP
    bytes: what stands before the suffix.  ``before`` is the place of the
    suffix that starts with it, or -1.
    """
    longest = max(map(len, strings))
    text = np.zeros((len(strings), STEP + 2 * longest + 1), np.uint8)
    sizes = np.array([len(s) for s in strings])
    for row, s in zip(text, strings, strict=True):
        row[STEP:STEP + len(s)] = np.frombuffer(s, np.uint8)
    ends = np.cumsum(sizes + 1)
    which = np.repeat(np.arange(len(strings)), sizes + 1)
    start = np.arange(len(which)) - np.repeat(ends - sizes - 1, sizes + 1)
    # no comparison looks further than WIDTH bytes
    keys = np.lib.stride_tricks.sliding_window_view(text, WIDTH, axis=1)[which, start + STEP]
    order = np.argsort(np.ascontiguousarray(keys).view(f"S{WIDTH}").ravel(), kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    symbol = np.lib.stride_tricks.sliding_window_view(text, STEP, axis=1)[which, start].copy().view(np.uint32).ravel()
    before = np.where(start >= STEP, place[np.arange(len(place)) - STEP], -1)
    return symbol[order], before[order], which[order], start[order]


def merged_intervals(strings: list[bytes], depth: int = WIDTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``string, start, interval`` of all runs of ``depth`` bytes that occur again.

    Runs in one interval are equal.  Only the shards' transforms are read while
    merging.  A suffix that is alone in its interval can have no equal, so it
    is left out from then on.
    """
    shards = [_sorted_shard(strings[i:i + SHARD_STRINGS]) for i in range(0, len(strings), SHARD_STRINGS)]
    offsets = np.cumsum([0, *(len(s[0]) for s in shards)])
    _, symbol = np.unique(np.concatenate([s[0] for s in shards]), return_inverse=True)
    if symbol.max() < 1 << 16:
        symbol = symbol.astype(np.uint16)                # sorted by radix
    before = np.concatenate([np.where(s[1] < 0, -1, s[1] + at) for s, at in zip(shards, offsets[:-1], strict=True)])
    which = np.concatenate([s[2] + i * SHARD_STRINGS for i, s in enumerate(shards)])
    start = np.concatenate([s[3] for s in shards])

    rows = np.flatnonzero(start >= depth)
    interval = np.zeros(len(rows), np.int64)
    for _ in range(depth // STEP):
        found = symbol[rows]
        order = np.argsort(found, kind="stable")
        found, group, rows = found[order], interval[order], before[rows[order]]
        new = np.concatenate([[True], (found[1:] != found[:-1]) | (group[1:] != group[:-1])]) if len(rows) else np.zeros(0, bool)
        shared = ~(new & np.append(new[1:], True)) if len(rows) else new
        rows, interval = rows[shared], np.cumsum(new)[shared]
    return which[rows], start[rows], interval


def _repeated_starts(strings: list[bytes], docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, byte) where a string of WIDTH bytes starts that starts earlier too."""
    which, at, interval = merged_intervals(strings)
    doc, byte = docs[which], starts[which] + at
    order = np.lexsort((byte, doc, interval))
    doc, byte, interval = doc[order], byte[order], interval[order]
    first = np.flatnonzero(np.diff(interval, prepend=-1))
    leader = np.repeat(first, np.diff(np.append(first, len(doc))))
    late = (doc != doc[leader]) | (byte != byte[leader])
    return doc[late], byte[late]


def _spans(doc: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts as covered spans (document, from, to); neighbouring starts join."""
    order = np.lexsort((byte, doc))
    doc, byte = doc[order], byte[order]
    if not len(doc):
        return doc, byte, byte
    new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (byte[1:] > byte[:-1] + 1)])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1
    return doc[first], byte[first], byte[last] + WIDTH


PLACE = ["anchor", "key", "id", "at", "size"]


def _repeats(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are the first of equal surroundings, and which lie elsewhere than the first.

    ``rows`` are the columns of PLACE, in that order.  Rows that are neither
    name the first place again.
    """
    new = np.concatenate([[True], (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])])
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return new, (rows[2] != rows[2, first]) | (_low(rows[3]) != _low(rows[3, first]))


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of all texts.

    Surroundings that repeat others of the same task have no key.  They take
    any anchor, so that a common one does not gather them in one task.
    """
    def out(found: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate(found, axis=1)
        rows = rows[:, np.lexsort((rows[3], rows[2], rows[1], rows[0]))]
        new, late = _repeats(rows)
        rows, late = rows[:, new | late], late[new | late]
        rows[0] = np.where(late, rows[0] ^ rows[2] ^ rows[3], rows[0])
        return pa.RecordBatch.from_arrays([pa.array(c, mask=late if name == "key" else None) for name, c in zip(PLACE, rows, strict=True)], PLACE)

    found, n = [], 0
    for batch in batches:
        for doc, data in zip(batch.column(0), batch.column(1), strict=True):
            anchor, key, at, size = anchors(np.frombuffer(data.as_py(), np.uint8))
            found.append(np.stack([anchor, key, np.full(len(anchor), doc.as_py()), at, size]))
            n += len(anchor)
            if n >= BATCH_ANCHORS:
                yield out(found)
                found, n = [], 0
    if n:
        yield out(found)


def _sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies of earlier surroundings, and those to compare with others.

    Rows come ordered by PLACE, so the first of equal surroundings is the
    earliest.  Only the last such row is kept from batch to batch, however
    often an anchor occurs.
    """
    def out(rows: np.ndarray, differs: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.array(rows[i]) for i in (0, 2, 3, 4)), pa.array(np.full(rows.shape[1], differs))],
                                          ["anchor", "id", "at", "size", "differs"])

    last, met = np.zeros((5, 0), np.int64), False
    for batch in batches:
        known = batch.column("key").is_null().to_numpy(zero_copy_only=False)
        rows = np.stack([batch.column(c).fill_null(0).to_numpy() for c in PLACE])
        yield out(rows[:, known], False)
        rows = np.concatenate([last, rows[:, ~known]], axis=1)
        if not rows.shape[1]:
            continue
        new, late = _repeats(rows)
        yield out(rows[:, late], False)
        firsts = rows[:, new]
        meets = np.concatenate([[met], firsts[0, 1:] == firsts[0, :-1]])
        met = bool(meets[-1])
        yield out(firsts[:, :-1][:, meets[:-1] | meets[1:]], True)
        last = firsts[:, -1:]
    if met:
        yield out(last, True)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            doc, text, hits = batch.column(0)[row].as_py(), batch.column(1)[row].as_py(), batch.column(2)[row].values
            at = hits.field("at").to_numpy()
            ends = at + hits.field("size").to_numpy()
            near = [text[a:b] for a, b in zip(_low(at).tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([hits.field("anchor"), pa.array(near, pa.binary()), pa.array(np.full(len(near), doc)), hits.field("at")],
                                             ["anchor", "near", "id", "at"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each string of WIDTH bytes in the surroundings, and its place."""
    for batch in batches:
        for row in range(batch.num_rows):
            doc, text, hits = batch.column(0)[row].as_py(), batch.column(1)[row].as_py(), batch.column(2)[row].as_py()
            starts = sorted({s for hit in hits for s in range(max(0, hit["at"] - REACH), hit["at"] + hit["size"] - WIDTH + 1)})
            found = [hashlib.blake2b(text[s:s + WIDTH], digest_size=16).digest() for s in starts]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(np.full(len(found), doc)), pa.array(starts, pa.int64())],
                                             ["digest", "id", "start"])


def contexts(anchor: int, near: bytes, at: int) -> list[tuple]:
    """Runs of bytes around an anchor.

    Surroundings that share a string of WIDTH bytes around the anchor share at
    least one: each run extends less far than such a string on one side, and
    by SIDE bytes less in all.
    """
    start = min(at, REACH)
    cuts = [(start - left, start + ANCHOR + REACH - SIDE - left) for left in range(0, REACH, SIDE)]
    return [(anchor, i, near[a:b]) for i, (a, b) in enumerate(cuts) if a >= 0 and b <= len(near)]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come ordered by anchor; an anchor's rows are compared together."""
    def found(rows: list[tuple]) -> pa.RecordBatch:
        around = [[hash(c) for c in contexts(anchor, near, at)] for anchor, near, _, at in rows]
        often = Counter(chain.from_iterable(around))
        rows = [row for row, c in zip(rows, around, strict=True) if any(often[x] > 1 for x in c)]
        spans = (np.zeros(0, np.int64),) * 3
        if rows:
            _, near, docs, at = zip(*rows, strict=True)
            spans = _spans(*_repeated_starts(list(near), np.array(docs), _low(np.array(at))))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in spans], ["id", "start", "end"])

    rows: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if len(rows) >= BATCH_STRINGS and row[0] != rows[-1][0]:
                yield found(rows)
                rows = []
            rows.append(row)
    if rows:
        yield found(rows)


def _repeats_by_digest(near: DataFrame) -> DataFrame:
    """``id, start, end`` of each string that starts earlier too.

    ``near`` has ``id``, ``data`` and ``hits``.
    """
    strings = stored(near.mapInArrow(_digests, "digest binary, id bigint, start bigint"), "common-strings")
    place = F.struct("id", "start")
    earliest = strings.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return strings.join(earliest, "digest").where(place != F.col("first")).select(
        "id", "start", (F.col("start") + WIDTH).alias("end"))


def repeated_spans(rows: DataFrame, most: int = MOST_STRINGS) -> DataFrame:
    """``id, start, end``: spans of repeated bytes, which may overlap.

    ``rows`` has ``id`` (long) and ``data`` (binary).  One task compares at
    most ``most`` surroundings of an anchor.
    """
    places = rows.mapInArrow(_find_anchors, "anchor bigint, key bigint, id bigint, at bigint, size bigint")
    sorted_out = stored(places.repartition("anchor").sortWithinPartitions(*PLACE).mapInArrow(
        _sort_out, "anchor bigint, id bigint, at bigint, size bigint, differs boolean"), "repeated-anchors")
    copies = sorted_out.where(~F.col("differs")).select("id", F.greatest(F.col("at") - REACH, F.lit(0)).alias("start"), (F.col("at") + F.col("size")).alias("end"))
    differing = sorted_out.where("differs")
    # few by their definition: each stands for more than ``most`` rows
    common = stored(differing.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most).select("anchor"), "common-anchors")

    def with_hits(places: DataFrame) -> DataFrame:
        return rows.join(places.groupBy("id").agg(F.collect_list(F.struct("anchor", "at", "size")).alias("hits")), "id")

    near = with_hits(differing.join(common, "anchor", "left_anti")).mapInArrow(
        _surroundings, "anchor bigint, near binary, id bigint, at bigint")
    compared = near.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _compare, "id bigint, start bigint, end bigint")
    if common.isEmpty():
        return copies.union(compared)
    return copies.union(compared).union(_repeats_by_digest(with_hits(differing.join(common, "anchor", "left_semi"))))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in range(batch.num_rows):
            text, spans = batch.column(1)[row].as_py(), batch.column(2)[row].as_py() or []
            digest, at, removed, runs = hashlib.sha256(), 0, 0, 0
            end = -1
            for span in sorted((s["start"], s["end"]) for s in spans):
                if span[0] > end:
                    digest.update(text[at:span[0]])
                    runs += 1
                    removed -= span[0]
                else:
                    removed -= end
                end = max(end, span[1])
                removed += end
                at = end
            digest.update(text[at:])
            out.append((len(text), removed, runs, digest.hexdigest()))
        columns = zip(*out, strict=True) if out else ((), (), (), ())
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame, doc_id: Column, text: Column, most: int = MOST_STRINGS) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256``: one row per input row."""
    rows = stored_by(docs.select(F.coalesce(doc_id.cast("long"), F.lit(-(1 << 63))).alias("id"),
                                 F.coalesce(text, F.lit("")).cast("binary").alias("data")), "id", "texts-by-id")
    spans = repeated_spans(rows, most).groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    done = rows.join(spans, "id", "left").mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    return done.withColumn("doc_id", F.when(F.col("doc_id") != -(1 << 63), F.col("doc_id")))
