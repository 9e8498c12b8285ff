"""Whitened embeddings from spectra that tasks keep up to date and merge.

Vectors are whole numbers (:func:`fixed_point`), so their sums are exact.
Four passes over them find the components:

1. their number and sums, which centre them;
2. each task keeps the eigenvalues and eigenvectors of the scatter it has seen
   and adds centred vectors to it one rank at a time.  A batch is first
   reduced to as many vectors of equal scatter as it has dimensions.  The
   spectra of all tasks are merged in the same way, FAN_IN at a time;
3. a Rayleigh-Ritz step over all vectors refines the merged eigenvectors to
   double precision;
4. the covariance of the whitened vectors shows how white they are.

Only sums of one vector's or one matrix's size reach Spark's driver.

A vector that is null, holds a null or non-finite entry, or is shorter than the
longest one is left out.  Repeated rows count each time.  Directions without
any variance cannot be whitened and give no components, so a table with fewer
than two different vectors gives no rows.  Columns other than the id and the
vector are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicast.llm.common import stored

FAN_IN = 64
ROUNDING = 8 * np.finfo(float).eps
LARGEST = 2 ** 63 - 1


def fixed_point(vector: Column, scale: int = 1024, offset: int = 100_000) -> Column:
    """``floor(scale * entry) + offset`` per entry; null if any has no such value."""
    whole = F.transform(vector, lambda c: F.when(
        F.abs(c.cast("double")) < float("inf"), F.try_add(F.floor(c.cast("double") * scale), F.lit(offset).cast("long"))))
    return F.when(~F.exists(whole, lambda x: x.isNull()), whole)


# ------------------------------------------------------------ rank-one updates
def _roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots r of ``1 + sum(weights / (poles - r)) = 0`` and ``poles[j] - r[i]``.

    One root lies above each pole.  It is sought as its distance from the
    nearest pole, by halving on a logarithmic scale, so that it keeps all its
    digits however close it lies.
    """
    total = weights.sum()
    above = np.append(poles[1:], poles[-1] + total)
    gap = above - poles
    middle = 1 + (weights / (poles - (poles + gap / 2)[:, None])).sum(axis=1)
    down = middle < 0
    down[-1] = False
    origin, side = np.where(down, above, poles), np.where(down, -1.0, 1.0)
    offset = poles - origin[:, None]
    high = np.where(np.arange(len(poles)) == len(poles) - 1, gap, gap / 2)
    low = np.where(down, np.append(weights[1:], 0) * gap / (2 * total), weights / (1 + 2 * total / gap))
    low = np.minimum(low, high)
    for _ in range(60):
        t = np.sqrt(low * high)
        value = 1 + (weights / (offset - (side * t)[:, None])).sum(axis=1)
        further = (value < 0) == (side > 0)
        low, high = np.where(further, t, low), np.where(further, high, t)
    t = side * np.sqrt(low * high)
    return origin + t, offset - t[:, None]


def add_vector(values: np.ndarray, basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors after adding ``vector``'s scatter.

    Eigenvectors that the vector does not meet stay as they are.  Where
    eigenvalues are equal, their vectors are turned until only one meets it.
    The others follow from the roots of the secular equation.
    """
    z = basis.T @ vector
    size = np.linalg.norm(z)
    noise = ROUNDING * max(values[-1], size * size)
    live = np.flatnonzero(np.abs(z) * size > noise)
    if not len(live):
        return values, basis
    values, basis = values.copy(), basis.copy()
    a, b = live[:-1], live[1:]
    if np.any((values[b] - values[a]) * np.abs(z[a] * z[b]) <= noise * (z[a] ** 2 + z[b] ** 2)):
        last = live[0]
        for i in live[1:]:
            r = np.hypot(z[last], z[i])
            c, s = z[i] / r, z[last] / r
            if (values[i] - values[last]) * abs(c * s) <= noise:
                basis[:, [last, i]] = basis[:, [last, i]] @ np.array([[c, s], [-s, c]])
                values[last], values[i] = c * c * values[last] + s * s * values[i], s * s * values[last] + c * c * values[i]
                z[last], z[i] = 0, r
            last = i
        live = live[z[live] != 0]
    poles = values[live]
    values[live], distance = _roots(poles, z[live] ** 2)
    # the weights that have exactly these roots keep the eigenvectors orthogonal
    between = np.abs(poles[:, None] - poles)
    np.fill_diagonal(between, 1)
    weights = np.sqrt(np.prod(np.abs(distance) / between, axis=0)) * np.sign(z[live])
    turned = weights / distance
    turned /= np.linalg.norm(turned, axis=1, keepdims=True)
    basis[:, live] = basis[:, live] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


# ------------------------------------------------------------ distributed passes
@dataclass(frozen=True)
class Whitening:
    """What the passes found: components are the columns of ``vectors``."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    total: float
    identity_error: float = 0.0


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * x - sums`` exactly."""
    peak = max(float(np.abs(x).max()) * n, max(abs(s) for s in sums))
    kind = np.int64 if peak < 2.0 ** 61 else object
    return x.astype(kind) * n - np.array(sums, dtype=kind)


def _centred(batches: Iterator[pa.RecordBatch], n: int, sums: list[int]) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield _deviations(_matrix(batch.column("x")), n, sums).astype(float) / n


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per vector length, the number of vectors and their sums."""
    found: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        sizes = batch.column("x").value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            x = _matrix(batch.column("x").filter(pa.array(sizes == size)))
            exact = np.int64 if x.size and float(np.abs(x).max()) * len(x) < 2.0 ** 62 else object
            n, sums = found.get(int(size), (0, 0))
            found[int(size)] = n + len(x), sums + x.astype(exact).sum(axis=0).astype(object)
    rows = [(size, n, [Decimal(int(s)) for s in sums]) for size, (n, sums) in found.items()]
    yield pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.int64()),
         pa.array([r[2] for r in rows], pa.list_(pa.decimal128(38, 0)))], ["size", "n", "sums"])


def _total(vectors: DataFrame, part: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None]) -> np.ndarray:
    """The sum over all tasks of an array that each task computes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = part(batches)
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([found.ravel()], pa.list_(pa.float64()))], ["part"])

    sums = vectors.mapInArrow(run, "part array<double>").select(F.posexplode("part").alias("at", "value"))
    return np.array([r[1] for r in sorted(sums.groupBy("at").agg(F.sum("value")).collect())])


def _merged_spectrum(vectors: DataFrame, tasks: int, n: int, sums: list[int]) -> np.ndarray:
    """Orthogonal eigenvectors (columns) of the scatter of all vectors."""
    d, schema = len(sums), "eigenvalues array<double>, basis array<double>"

    def spectrum(terms: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        values, basis = np.zeros(d), np.eye(d)
        for term in terms:
            for vector in term:
                values, basis = add_vector(values, basis, vector)
        yield pa.RecordBatch.from_arrays([pa.array([values], pa.list_(pa.float64())),
                                          pa.array([basis.ravel()], pa.list_(pa.float64()))], ["eigenvalues", "basis"])

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centred = _centred(batches, n, sums)
        yield from spectrum(np.linalg.qr(v, mode="r") if len(v) > d else v for v in centred)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from spectrum((_matrix(b.column("basis").slice(i, 1)).reshape(d, d)
                             * np.sqrt(np.maximum(_matrix(b.column("eigenvalues").slice(i, 1))[0], 0))).T
                            for b in batches for i in range(b.num_rows))

    spectra = vectors.mapInArrow(seen, schema)
    while True:
        tasks = -(-tasks // FAN_IN)
        spectra = spectra.repartition(tasks).mapInArrow(merge, schema)
        if tasks == 1:
            return np.linalg.qr(np.array(spectra.first()["basis"]).reshape(d, d))[0]


def _usable(rows: DataFrame, vector: Column, size: int, *keep: Column) -> DataFrame:
    return rows.select(*keep, vector.alias("x")).where(F.size("x") == size)


def fit(rows: DataFrame, vector: Column, components: int = 8) -> Whitening | None:
    """The leading components of all vectors; None where there is no variance."""
    given = rows.select(vector.alias("x")).where("x IS NOT NULL")
    counts = stored(given.mapInArrow(_counts, "size int, n bigint, sums array<decimal(38,0)>"), "vector-sums")
    tasks, size = counts.agg(F.count(F.lit(1)), F.max("size")).first()
    if not size:
        return None
    longest = counts.where(F.col("size") == size)
    n = longest.agg(F.sum("n")).first()[0]
    by_dimension = longest.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value")).collect()
    sums = [int(s) for _, s in sorted(by_dimension)]
    vectors = _usable(rows, vector, size)
    basis = _merged_spectrum(vectors, tasks, n, sums)

    def scatter(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(((v @ basis).T @ (v @ basis) for v in _centred(batches, n, sums)), np.zeros((size, size)))

    small = _total(vectors, scatter).reshape(size, size) / n
    values, turn = np.linalg.eigh((small + small.T) / 2)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > size * ROUNDING * max(values.max(), 0)]
    if not len(order):
        return None
    found = Whitening(n, sums, values[order], (basis @ turn)[:, order], float(np.trace(small)))

    def products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        k = len(order)
        out = np.zeros((k + 1, k))
        for v in _centred(batches, n, sums):
            w = v @ found.vectors / np.sqrt(found.values)
            out += np.vstack([w.T @ w, w.sum(axis=0)])
        return out

    sums_of = _total(vectors, products).reshape(-1, len(order)) / n
    covariance = sums_of[:-1] - np.outer(sums_of[-1], sums_of[-1])
    return Whitening(n, sums, found.values, found.vectors, found.total, float(np.abs(covariance - np.eye(len(order))).max()))


def whiten(rows: DataFrame, vec_id: Column, vector: Column, components: int = 8) -> DataFrame:
    """One row per vector and component, components numbered from 1 by variance.

    ``deviation`` is the sum over dimensions of ``(n * x - sum)^2``, null where
    it does not fit a long; ``explained`` is the component's share of the whole
    variance; ``identity_error`` is the largest entry by which the covariance of
    all whitened vectors differs from the identity.
    """
    kind = rows.select(vec_id.alias("vec_id")).schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    model = fit(rows, vector, components)
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    k, names = len(model.values), ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            off = _deviations(_matrix(batch.column("x")), model.n, model.sums)
            if off.dtype != object and float(np.abs(off).max()) ** 2 * off.shape[1] >= LARGEST:
                off = off.astype(object)
            deviation = [int(s) if s <= LARGEST else None for s in (off * off).sum(axis=1)]
            white = off.astype(float) / model.n @ model.vectors / np.sqrt(model.values)
            rows_of = np.repeat(np.arange(len(off)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows_of)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(off))),
                 pa.array(np.full(len(rows_of), model.n)), pa.array(deviation, pa.int64()).take(pa.array(rows_of)),
                 pa.array(white.ravel()), pa.array(np.tile(model.values / model.total, len(off))),
                 pa.array(np.full(len(rows_of), model.identity_error))], names)

    return _usable(rows, vector, len(model.sums), vec_id.alias("vec_id")).mapInArrow(run, schema)
