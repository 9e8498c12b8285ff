"""Toxicity scores from the nearest labelled examples.

A text becomes a TF-IDF vector over telling terms: words and word beginnings
whose share among toxic examples differs clearly from their share among the
others.  Document frequencies are counted over the whole corpus.  The nearest
examples by exact cosine come from an inverted index that keeps the largest
weight of each term per block of examples: blocks whose bound cannot reach the
NEIGHBOURS-th best similarity are skipped, which changes no result.  Neighbours
vote with their similarity, and the vote is calibrated on the examples
themselves, each judged by all others.

At most MAX_EXAMPLES labelled texts are used (the ones with the smallest id
hashes), so the index fits every executor whatever the corpus holds.

Null texts count as empty.  Texts without any telling term, empty ones
included, get the share of toxic examples among examples without one.  Without
labelled examples every score is 0.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from indicast.llm.common import stored

MAX_EXAMPLES = 5_000
MAX_TERMS = 4096
MIN_EXAMPLES = 5         # a term must occur in as many examples
MIN_Z = 6.0              # and differ by as many standard errors
STEMS = (4, 5, 6, 7)     # lengths of word beginnings
NEIGHBOURS = 25
EVIDENCE = 5
BLOCK = 64
WORD = re.compile(r"\w+")


def telling_terms(examples: DataFrame) -> dict[str, int]:
    """Numbers for the terms that set toxic examples apart.

    ``examples`` has ``text`` and ``toxic``; at most MAX_TERMS come back.
    """
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({t for w in set(WORD.findall((x or "").lower())) for t in _terms(w)})
                     for x in batch.column(0).to_pylist()]
            sizes = [len(f) for f in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array([t for f in found for t in f], pa.string()),
                 pa.array(np.repeat(batch.column(1).to_numpy(zero_copy_only=False), sizes), pa.int32())], ["term", "toxic"])

    totals = examples.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    n, bad = totals[0], totals[1] or 0
    if not 0 < bad < n:
        return {}
    counted = examples.select("text", "toxic").mapInArrow(terms, "term string, toxic int").groupBy("term").agg(
        F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("bad")).where(F.col("n") >= MIN_EXAMPLES)
    share = F.col("n") / n
    error = F.sqrt(share * (1 - share) * (1 / bad + 1 / (n - bad)) + 1e-12)
    z = F.abs(F.col("bad") / bad - (F.col("n") - F.col("bad")) / (n - bad)) / error
    best = counted.withColumn("z", z).where(F.col("z") >= MIN_Z).orderBy(F.desc("z"), "term").limit(MAX_TERMS).collect()
    return {r["term"]: i for i, r in enumerate(best)}


def _terms(word: str) -> list[str]:
    return [word, *(word[:k] + "*" for k in STEMS if len(word) > k)]


def term_vectors(docs: DataFrame, doc_id: Column, text: Column, terms: dict[str, int]) -> DataFrame:
    """``doc_id, terms, counts``: the telling terms of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, ...]] = {}
        number = shared.value
        for batch in batches:
            ids, counts = [], []
            for x in batch.column(1):
                found: dict[int, int] = defaultdict(int)
                for word in WORD.findall((x.as_py() or "").lower()):
                    hit = known.get(word)
                    if hit is None:
                        if len(known) > 500_000:
                            known.clear()
                        hit = known[word] = tuple(number[t] for t in _terms(word) if t in number)
                    for t in hit:
                        found[t] += 1
                order = sorted(found)
                ids.append(order)
                counts.append([found[t] for t in order])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                ["doc_id", "terms", "counts"])

    rows = docs.select(doc_id.alias("doc_id"), text.alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, terms array<int>, counts array<int>")


def unit_vector(terms: list[int], counts: list[int], idf: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf[terms]
    return weights / np.sqrt((weights * weights).sum())


@dataclass
class BlockMaxIndex:
    """Inverted index over examples, with the largest weight per term and block."""

    idf: np.ndarray
    labels: np.ndarray = field(default_factory=lambda: np.zeros(0))
    ids: list = field(default_factory=list)
    postings: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    best: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    blank: float = 0.0
    steps: tuple[np.ndarray, np.ndarray] | None = None

    @classmethod
    def build(cls, examples: list[tuple], idf: np.ndarray) -> BlockMaxIndex:
        """``examples`` are terms, counts, label and, for evidence, an id."""
        # like examples share blocks, so that bounds are tight
        told = sorted((e for e in examples if e[0]), key=lambda e: (e[0], e[1], e[2]))
        index = cls(idf, np.array([e[2] for e in told], float), [e[3] if len(e) > 3 else None for e in told])
        rows: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for i, (terms, counts, *_) in enumerate(told):
            for t, w in zip(terms, unit_vector(terms, counts, idf), strict=True):
                rows[t].append((i, w))
        for t, found in rows.items():
            at, weight = np.array([i for i, _ in found]), np.array([w for _, w in found])
            blocks, first = np.unique(at // BLOCK, return_index=True)
            index.postings[t] = at, weight
            index.best[t] = blocks, np.maximum.reduceat(weight, first)
        blank = [e[2] for e in examples if not e[0]]
        everyone = sum(e[2] for e in examples) / max(1, len(examples))
        index.blank = (sum(blank) + everyone) / (len(blank) + 1)
        if len(told):
            votes = np.array([index.vote(*index.nearest(t, c, skip=i)) for i, (t, c, *_) in enumerate(told)])
            index.steps = _monotone(votes, index.labels)
        return index

    def nearest(self, terms: list[int], counts: list[int], skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples and their cosines, best first; ties by number."""
        query = [(t, w) for t, w in zip(terms, unit_vector(terms, counts, self.idf), strict=True) if t in self.postings]
        bound = np.zeros(len(self.labels) // BLOCK + 1)
        for t, w in query:
            blocks, most = self.best[t]
            bound[blocks] += w * most
        order = np.argsort(-bound, kind="stable")
        order = order[bound[order] > 0]
        found, cosine = np.zeros(0, np.int64), np.zeros(0)
        for start in range(0, len(order), 8):
            blocks = order[start:start + 8]
            if len(found) == NEIGHBOURS and bound[blocks[0]] < cosine[-1] - 1e-12:
                break
            score = np.zeros((len(blocks), BLOCK))
            for t, w in query:
                at, weight = self.postings[t]
                low, high = np.searchsorted(at, blocks * BLOCK), np.searchsorted(at, (blocks + 1) * BLOCK)
                for i, (a, b) in enumerate(zip(low.tolist(), high.tolist(), strict=True)):
                    score[i, at[a:b] - blocks[i] * BLOCK] += w * weight[a:b]
            i, j = np.nonzero(score)
            at = np.concatenate([found, blocks[i] * BLOCK + j])
            all_scores = np.concatenate([cosine, score[i, j]])
            all_scores[at == skip] = 0
            top = np.lexsort((at, -all_scores.round(12)))[:NEIGHBOURS]
            found, cosine = at[top], all_scores[top]
        return found, cosine

    def vote(self, found: np.ndarray, cosine: np.ndarray) -> float:
        return float((cosine @ self.labels[found] + 0.5 * self.blank) / (cosine.sum() + 0.5))

    def score(self, terms: list[int], counts: list[int]) -> tuple[float, float, int, list]:
        """(calibrated score, similarity of the nearest example, neighbours, ids of the nearest)."""
        if not terms or self.steps is None:
            return self.blank, 0.0, 0, []
        found, cosine = self.nearest(terms, counts)
        score = float(np.interp(self.vote(found, cosine), *self.steps))
        return score, float(cosine[0]) if len(cosine) else 0.0, len(found), [self.ids[i] for i in found[:EVIDENCE]]


def _monotone(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic steps from vote to the share of toxic examples."""
    order = np.argsort(votes, kind="stable")
    pools: list[list[float]] = []
    for v, y in zip(votes[order].tolist(), labels[order].tolist(), strict=True):
        pools.append([v, y, 1.0])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            v2, y2, n2 = pools.pop()
            v1, y1, n1 = pools[-1]
            pools[-1] = [(v1 * n1 + v2 * n2) / (n1 + n2), y1 + y2, n1 + n2]
    return np.array([p[0] for p in pools]), np.array([(p[1] + 0.5) / (p[2] + 1) for p in pools])


def choose_examples(labelled: DataFrame) -> DataFrame:
    """At most MAX_EXAMPLES rows with a label, by the hash of their ``doc_id``."""
    return labelled.where("toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES)


def score_documents(docs: DataFrame, doc_id: Column, text: Column, examples: DataFrame) -> DataFrame:
    """``doc_id, score, nearest, neighbours, evidence``: one row per input row.

    ``examples`` has ``doc_id``, ``text`` and ``toxic`` (0 or 1).  ``evidence``
    are the ids of the EVIDENCE nearest examples, ``nearest`` the cosine of the
    first, ``neighbours`` the number of examples that voted.
    """
    chosen = stored(choose_examples(examples)
                    .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic")),
                    "examples").repartition(64)
    terms = telling_terms(chosen)
    vectors = stored(term_vectors(docs, doc_id, text, terms), "term-vectors")
    counted = vectors.select(F.explode("terms").alias("t")).groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()
    n = vectors.count()
    idf = np.full(max(1, len(terms)), np.log(1.0 + n))
    for r in counted:
        idf[r["t"]] = np.log((1.0 + n) / (1.0 + r["n"])) + 0.1
    labelled = term_vectors(chosen, F.struct("doc_id", "toxic"), F.col("text"), terms).select(
        "terms", "counts", F.col("doc_id.toxic").alias("toxic"), "doc_id.doc_id").collect()
    index = BlockMaxIndex.build([(r["terms"], r["counts"], r["toxic"], r["doc_id"]) for r in labelled], idf)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple, tuple[float, float, int, list]] = {}
        for batch in batches:
            out = []
            for t, c in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                key = (tuple(t), tuple(c))
                if key not in known:
                    if len(known) > 200_000:
                        known.clear()
                    known[key] = shared.value.score(t, c)
                out.append(known[key])
            score, nearest, many, evidence = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score, pa.float64()), pa.array(nearest, pa.float64()), pa.array(many, pa.int32()),
                 pa.array(evidence, pa.list_(id_type))], ["doc_id", "score", "nearest", "neighbours", "evidence"])

    kind = vectors.schema["doc_id"].dataType.simpleString()
    id_type = to_arrow_type(chosen.schema["doc_id"].dataType)
    of = chosen.schema["doc_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"doc_id {kind}, score double, nearest double, neighbours int, evidence array<{of}>")
