"""The prefix trie against a plain dictionary of all beginnings."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from indicast.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, name string, path int"


def plain(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:-1] == p] for p in members}
    found = set()
    for p, convs in members.items():
        below = [q for q in members if q[:len(p)] == p]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(p))
        found.add((min(convs), len(p), min(members[p[:-1]]) if p else None, len(convs), len(children[p]),
                   sum(not children[q] for q in below), sum((len(members[q]) - 1) * len(q[-1][1]) for q in below if q),
                   hashlib.sha256(ends.encode()).hexdigest()))
    return found


def made_up(seed: int, n: int = 120) -> dict[int, list[tuple[str, str]]]:
    """Invented turns from a small stock, so that many conversations begin alike."""
    rng = random.Random(seed)
    stock = [(role, text) for role in ("user", "assistant", "") for text in ("hé", "a", "", "🎉 yes", "1:a")]
    found = {rng.randrange(20_000): [rng.choice(stock[:rng.choice((2, 15))]) for _ in range(rng.randrange(6))] for _ in range(n)}
    found |= {30_000 + i: [stock[0]] * 3 for i in range(40)}          # copies of one conversation
    return found | {50_000: [stock[1]] * 70}                          # and a long one


@pytest.mark.parametrize("seed,records", [(1, 10_000), (2, 7), (3, 1)])
def test_trie_equals_a_plain_version(spark, seed, records):
    given = made_up(seed)
    rows = [(c, i, r, t, "x", 0) for c, turns in given.items() for i, (r, t) in enumerate(turns)]
    random.Random(seed).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    turns = prefix_trie.collect_turns(table, F.col("conv_id"), F.col("turn"), F.col("role"), F.col("text"))
    silent = spark.createDataFrame([(c,) for c, t in given.items() if not t], "conv_id long")
    turns = turns.unionByName(silent, allowMissingColumns=True)
    before = {k: spark.conf.get(k) for k in ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", records)   # small batches have many seams
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        found = prefix_trie.prefix_trie(turns, F.col("conv_id"), F.col("turns")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain(given)


def test_nulls_and_order_of_turns(spark):
    # made-up chat turns
    rows = [(1, 2, "user", "b", "", 0), (1, None, None, "a", "", 0), (1, 10, "user", None, "", 0), (None, 1, "user", "lost", "", 0),
            (2, 0, "", "a", "", 0), (3, 1, "b", "x", "", 0), (3, 1, "a", "y", "", 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    turns = prefix_trie.collect_turns(table, F.col("conv_id"), F.col("turn"), F.col("role"), F.col("text"))
    found = {tuple(r) for r in prefix_trie.prefix_trie(turns, F.col("conv_id"), F.col("turns")).collect()}
    assert found == plain({1: [("", "a"), ("user", "b"), ("user", "")], 2: [("", "a")], 3: [("a", "y"), ("b", "x")]})


def test_no_conversations_have_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turns array<struct<role:string,text:string>>")
    assert prefix_trie.prefix_trie(turns, F.col("conv_id"), F.col("turns")).count() == 0
