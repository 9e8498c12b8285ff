"""Exact duplicate removal with Patricia tries.

Each input partition first collapses its own copies in a compressed radix
trie, so a text that a third of all rows repeat leaves a partition once.  The
remaining texts are dealt out by length and content hash, and a second trie
compares them byte by byte; the node where a text ends holds its owner.  A
trie whose texts outgrow TRIE_BYTES gives up its largest subtree: the owners
found there are passed on and merged later, so memory is bounded.

Null texts count as empty.  A null id never owns a text that another row
shares.  Repeated rows are members of their text's group one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicast.llm.common import stored

TRIE_BYTES = 64 << 20
NODE_BYTES = 300        # of a node besides its label: the object, its edges and its place in its parent's


class Node:
    __slots__ = ("copies", "edges", "label", "owner")

    def __init__(self, label: bytes):
        self.label = label
        self.edges: dict[int, Node] = {}
        self.owner: int | None = None
        self.copies = 0


def _common(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of ``label`` agree with ``text`` from ``at`` on."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        mid = (low + high + 1) // 2
        if text[at + low:at + mid] == label[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low


class PatriciaTrie:
    """Byte strings with the best owner id and the number of copies of each."""

    def __init__(self, largest: bool, limit: int = TRIE_BYTES):
        self.root, self.largest, self.limit, self.held = Node(b""), largest, limit, 0

    def _better(self, a: int | None, b: int | None) -> int | None:
        if a is None or b is None:
            return b if a is None else a
        return max(a, b) if self.largest else min(a, b)

    def insert(self, text: bytes, owner: int | None, copies: int) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.edges.get(text[at])
            if child is None:
                child = Node(text[at:])
                node.edges[text[at]] = child
                self.held += len(text) - at + NODE_BYTES
            elif not text.startswith(child.label, at):
                shared = _common(child.label, text, at)
                upper = Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.edges[child.label[0]] = child
                node.edges[text[at]] = child = upper
                self.held += NODE_BYTES
            node, at = child, at + len(child.label)
        node.owner = self._better(node.owner, owner)
        node.copies += copies

    @staticmethod
    def _ends(node: Node, above: bytes) -> Iterator[tuple[bytes, int | None, int]]:
        open_ = [(node, above + node.label)]
        while open_:
            node, text = open_.pop()
            if node.copies:
                yield text, node.owner, node.copies
            open_ += [(child, text + child.label) for child in node.edges.values()]

    @staticmethod
    def _size(node: Node) -> int:
        size, open_ = 0, [node]
        while open_:
            node = open_.pop()
            size += len(node.label) + NODE_BYTES
            open_ += node.edges.values()
        return size

    def spill(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Give up the largest subtrees until half of the limit is free."""
        by_size = sorted(((self._size(c), first) for first, c in self.root.edges.items()), reverse=True)
        for size, first in by_size:
            if self.held <= self.limit // 2:
                return
            self.held -= size
            yield from self._ends(self.root.edges.pop(first), b"")

    def drain(self) -> Iterator[tuple[bytes, int | None, int]]:
        root, self.root, self.held = self.root, Node(b""), 0
        yield from self._ends(root, b"")


def _through_trie(batches: Iterator[pa.RecordBatch], largest: bool, limit: int) -> Iterator[tuple[bytes, int | None, int]]:
    trie = PatriciaTrie(largest, limit)
    for batch in batches:
        texts, owners, copies = (batch.column(i) for i in range(3))
        for text, owner, n in zip(texts, owners.to_pylist(), copies.to_pylist(), strict=True):
            trie.insert(text.as_py(), owner, n)
            if trie.held > trie.limit:
                yield from trie.spill()
    yield from trie.drain()


def _chunks(found: Iterator[tuple], width: int = 8 << 20) -> Iterator[list[tuple]]:
    """Lists of rows whose texts add up to about ``width`` bytes."""
    rows, size = [], 0
    for row in found:
        rows.append(row)
        size += len(row[0]) + 64
        if size > width:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def text_owners(docs: DataFrame, doc_id: Column, text: Column, keep: str = "smallest", limit: int = TRIE_BYTES) -> DataFrame:
    """``text_sha256, length, keep_id, group_size``: one row per distinct text."""
    largest = {"smallest": False, "largest": True}[keep]

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _chunks(_through_trie(batches, largest, limit)):
            texts, owners, copies = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.binary()), pa.array(owners, pa.int64()), pa.array(copies, pa.int64())],
                ["text", "owner", "copies"])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _chunks(_through_trie(batches, largest, limit)):
            texts, owners, copies = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([hashlib.sha256(t).hexdigest() for t in texts]), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array(owners, pa.int64()), pa.array(copies, pa.int64())],
                ["text_sha256", "length", "owner", "copies"])

    rows = docs.select(F.coalesce(text, F.lit("")).cast("binary").alias("text"), doc_id.cast("long").alias("owner"),
                       F.lit(1).cast("long").alias("copies"))
    once = rows.mapInArrow(collapse, "text binary, owner bigint, copies bigint")
    dealt = once.repartition(F.octet_length("text"), F.xxhash64("text"))
    found = dealt.mapInArrow(own, "text_sha256 string, length bigint, owner bigint, copies bigint")
    best = F.max if largest else F.min
    return found.groupBy("text_sha256", "length").agg(best("owner").alias("keep_id"), F.sum("copies").alias("group_size"))


def mark_duplicates(docs: DataFrame, doc_id: Column, text: Column, keep: str = "smallest") -> DataFrame:
    """Every row with the owner of its text, the group's size and whether it stays."""
    filled = F.coalesce(text, F.lit(""))
    members = docs.select(doc_id.alias("doc_id"), F.sha2(filled, 256).alias("text_sha256"),
                          F.octet_length(filled).cast("long").alias("length"))
    # read back from a table, so that Spark can split the rows of a hot text
    owned = members.join(stored(text_owners(docs, doc_id, text, keep), "text-owners"), ["text_sha256", "length"])
    return owned.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "text_sha256")
