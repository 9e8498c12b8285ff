"""The prefix trie of all conversations: what they share from their first turn on.

Every distinct beginning of a conversation is a node.  A turn is named by
WIDTH bytes, a digest of role and text and the text's length, so that a
conversation is one byte string and texts are not shuffled again.

Distinct conversations are sorted.  Two neighbours share as many turns as any
two conversations on either side of them, so these shared lengths are all
the trie's edges.  Each task takes its sorted rows in batches and joins
neighbours with union-find, longest shared beginnings first: every union
makes or widens a branching node, and the nodes below it are complete.  Only the
nodes on the first and the last path of a batch can go on in a neighbouring
one.  They are added up by name, less what both neighbours count of the path
they share.

A conversation is held by one task, with WIDTH bytes a turn; a group of equal
conversations is not: their ids are gathered in blocks of ID_BLOCK.  The digest
of a node's ids must read them in order, so one task hashes those blocks.

Null roles and texts count as empty, a null list of turns as no turns.
Conversations without an id are left out.  Rows with the same id count as
conversations of their own.  An empty table has no nodes.  Columns other than
the given ones are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicast.llm.common import stored

DIGEST, WIDTH = 16, 20
ID_BLOCK = 4096
NODE = ("name binary, parent_name binary, conv_id bigint, parent_conv_id bigint, depth bigint, n_convs bigint, "
        "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string")
_COLUMNS = [c.split()[0] for c in NODE.split(", ")]
_TYPES = [{"binary": pa.binary(), "bigint": pa.int64(), "string": pa.string()}[c.split()[1]] for c in NODE.split(", ")]


def collect_turns(rows: DataFrame, conv_id: Column, turn: Column, role: Column, text: Column) -> DataFrame:
    """``conv_id, turns``: the turns of each conversation in order.

    A null turn number comes first; equal numbers are ordered by role and text.
    """
    said = F.struct(turn.alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    grouped = rows.select(conv_id.alias("conv_id"), said.alias("said")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("said")).alias("turns"))
    return grouped.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _path(turns: Column) -> Column:
    """The names of the turns, one after the other."""
    def name(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        digest = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)
        return F.concat(F.substring(digest, 1, 2 * DIGEST), F.lpad(F.hex(F.char_length(text)), 2 * (WIDTH - DIGEST), "0"))

    return F.unhex(F.array_join(F.transform(F.coalesce(turns, F.array()), name), ""))


# ------------------------------------------------------------ distinct conversations
def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from its sorted blocks of ids."""
    path, copies, first, seen = None, 0, 0, hashlib.sha256()

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else ([], [], [], [])
        types = (pa.binary(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          ["path", "copies", "first", "ends"])

    for batch in batches:
        done = []
        for new, n, least, ids in zip(*(batch.column(c).to_pylist() for c in ("path", "copies", "first", "ids")), strict=True):
            if new != path:
                if path is not None:
                    done.append((path, copies, first, seen.hexdigest()))
                path, copies, first, seen = new, 0, least, hashlib.sha256()
            seen.update((("," if copies else "") + ids).encode())
            copies += n
        yield batch_of(done)
    if path is not None:
        yield batch_of([(path, copies, first, seen.hexdigest())])


def distinct_paths(conversations: DataFrame, conv_id: Column, turns: Column) -> DataFrame:
    """``path, copies, first, ends``: each distinct conversation, how many share
    it, the smallest of their ids and a digest of all of them."""
    paths = conversations.select(conv_id.cast("long").alias("id"), _path(turns).alias("path")).where("id IS NOT NULL")
    blocks = paths.groupBy("path", F.floor(F.col("id") / ID_BLOCK).alias("block")).agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("first"), F.sort_array(F.collect_list("id")).alias("ids"))
    blocks = blocks.select("path", "block", "copies", "first", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    return blocks.repartition("path").sortWithinPartitions("path", "block").mapInArrow(
        _hash_ids, "path binary, copies bigint, first bigint, ends string")


# ------------------------------------------------------------ forests
def _shared_turns(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b)) // WIDTH
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * WIDTH:middle * WIDTH] == b[low * WIDTH:middle * WIDTH]:
            low = middle
        else:
            high = middle - 1
    return low


def _length(path: bytes, depth: int) -> int:
    """Code points of the turn that leads to ``depth``; none lead to the root."""
    return int.from_bytes(path[depth * WIDTH - WIDTH + DIGEST:depth * WIDTH], "big") if depth else 0


def _names(path: bytes) -> list[bytes]:
    """The nodes on a path, from the root on, by a digest of what leads to them."""
    seen = hashlib.blake2b(digest_size=DIGEST)
    names = [seen.digest()]
    for at in range(0, len(path), WIDTH):
        seen.update(path[at:at + WIDTH])
        names.append(seen.digest())
    return names


class Component:
    """Neighbouring conversations joined so far, and the highest node they share."""

    __slots__ = ("below", "children", "convs", "depth", "ends", "first", "leaves", "path", "saved", "spine")

    def __init__(self, path: bytes, copies: int, first: int, ends: str, spine: list[bytes] | None):
        self.path, self.convs, self.first, self.ends, self.spine = path, copies, first, ends, spine
        self.depth, self.children, self.leaves, self.saved, self.below = len(path) // WIDTH, 0, 1, 0, []

    def lift(self, depth: int) -> Iterator[list]:
        """Complete the nodes deeper than ``depth``; the node there has one child so far."""
        while self.depth > depth:
            self.saved += (self.convs - 1) * _length(self.path, self.depth)
            name = self.spine[self.depth] if self.spine else None
            node = [name, None, self.first, None, self.depth, self.convs, self.children, self.leaves, self.saved, self.ends]
            for child in self.below:
                child[1], child[3] = name, self.first
            self.below, self.children, self.ends, self.depth = [node], 1, None, self.depth - 1
            yield node

    def join(self, right: Component) -> None:
        """Take over the next component, lifted to the same depth."""
        self.leaves = right.leaves + (self.leaves if self.children else 0)
        self.convs, self.saved, self.children = self.convs + right.convs, self.saved + right.saved, self.children + right.children
        self.first, self.spine = min(self.first, right.first), self.spine or right.spine
        self.below += right.below


def forest(rows: list[tuple[bytes, int, int, str]]) -> list[list]:
    """All nodes of sorted distinct paths; those that neighbours may share have names."""
    paths = [r[0] for r in rows]
    shared = [_shared_turns(a, b) for a, b in pairwise(paths)]
    spines = {0: _names(paths[0]), len(rows) - 1: _names(paths[-1])}
    parts = [Component(*row, spines.get(i)) for i, row in enumerate(rows)]
    owner, nodes = list(range(len(rows))), []

    def find(i: int) -> int:
        while owner[i] != i:
            owner[i] = i = owner[owner[i]]
        return i

    for i in sorted(range(len(shared)), key=lambda i: -shared[i]):   # equal depths from left to right
        left, right = find(i), find(i + 1)
        nodes += parts[left].lift(shared[i])
        nodes += parts[right].lift(shared[i])
        parts[left].join(parts[right])
        owner[right], parts[right] = left, None
    nodes += parts[0].lift(-1)
    return nodes


def seam(before: bytes, after: bytes) -> Iterator[list]:
    """What two neighbouring forests both count of the path they share, to be added."""
    shared = _shared_turns(before, after)
    names, saved = _names(after[:shared * WIDTH]), 0
    for depth in range(shared, -1, -1):
        saved += _length(after, depth)
        yield [names[depth], None, None, None, depth, 0, -(depth < shared), -(len(before) == shared * WIDTH), saved, None]


def _batch(nodes: list[list], first: bytes | None = None, last: bytes | None = None) -> pa.RecordBatch:
    columns = [pa.array(c, t) for c, t in zip(zip(*nodes, strict=True), _TYPES, strict=True)]
    ends = [pa.array([end] * len(nodes), pa.binary()) for end in (first, last)]
    return pa.RecordBatch.from_arrays(columns + ends, [*_COLUMNS, "first_path", "last_path"])


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The forest of each batch; a last row tells where the task's rows begin and end."""
    first = last = None
    for batch in batches:
        rows = list(zip(*(batch.column(c).to_pylist() for c in ("path", "copies", "first", "ends")), strict=True))
        if not rows:
            continue
        nodes = forest(rows)
        if last is None:
            first = rows[0][0]
        else:
            nodes += seam(last, rows[0][0])
        last = rows[-1][0]
        yield _batch(nodes)
    if last is not None:
        yield _batch([[None] * len(_COLUMNS)], first, last)


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for before, after in zip(batch.column("before").to_pylist(), batch.column("after").to_pylist(), strict=True):
            nodes = list(seam(before, after))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*nodes, strict=True), _TYPES, strict=True)], _COLUMNS)


def prefix_trie(conversations: DataFrame, conv_id: Column, turns: Column) -> DataFrame:
    """One row per node, named by its smallest conversation and its depth.

    ``turns`` is an array of structs with ``role`` and ``text``.  A node's
    members are the conversations that begin with its turns; ``saved_tokens``
    are the code points that storing each turn below it once would save, its
    own included; ``ends_sha256`` digests the ids of conversations that end there.
    """
    paths = stored(distinct_paths(conversations, conv_id, turns), "conversation-paths")
    parts = stored(paths.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(
        _forests, f"{NODE}, first_path binary, last_path binary"), "conversation-forests")
    limits = parts.where("last_path IS NOT NULL").select(
        F.col("first_path").alias("after"), F.lag("last_path").over(Window.orderBy("first_path")).alias("before"))
    seams = limits.where("before IS NOT NULL").mapInArrow(_seams, NODE)
    nodes = parts.where("last_path IS NULL").select(*_COLUMNS)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = stored(nodes.where("name IS NOT NULL").unionByName(seams).groupBy("name").agg(
        F.max("parent_name").alias("parent_name"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums,
        F.max("ends_sha256").alias("ends_sha256")), "conversation-spines")
    inner = nodes.where("name IS NULL")
    parents = merged.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("parent_conv_id"))
    hanging = inner.where("parent_name IS NOT NULL").drop("parent_conv_id").unionByName(merged).join(parents, "parent_name", "left")
    found = inner.where("parent_name IS NULL").unionByName(hanging.select(*_COLUMNS))
    nobody = hashlib.sha256().hexdigest()
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"))
