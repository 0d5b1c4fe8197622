"""Whitening of embeddings by an incremental eigendecomposition.

1. Every task keeps the eigenvalues and eigenvectors (the spectrum) of the scatter matrix of
   the rows it has read. It grows by rank-one updates: the new eigenvalues are the roots of a
   secular equation; directions that the update doesn't touch, and all but one of those with
   equal eigenvalues, are deflated and stay. A block of rows, less its mean, is first reduced
   to its triangular factor, which has the same scatter in no more rows than dimensions; these
   are the updates, and the distance of the block's mean from the mean so far is the last.
2. Spectra are combined, a bounded number at a time: one takes in the other's eigenvectors,
   each a rank-one update, and the distance of their means.
3. Rounding errors of many updates are removed by one more distributed pass, a Rayleigh-Ritz
   step: the exact covariance is projected on the eigenvectors found and solved there.

What travels between tasks or to the driver is a matrix of the size of one vector squared,
whatever the number of rows.

Defined results: `whole_vectors` says which vectors take no part; repeated rows count each
time; components without variance (fewer distinct vectors than dimensions) have NULL in
`whitened`; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galphot.llm.components import stored
from galphot.llm.vectors import matrix, whole_vectors
from galphot.session import ship_package

#: Partial results combined by one task.
FAN_IN = 32
EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of 1 + sum(weights / (poles - root)) = 0, one after each pole, and [j, i]: poles[j] - root[i].

    `poles` rise and all weights are positive. Each root is sought from the nearer side of its
    interval, where differences to the poles keep their digits.
    """
    above = np.tri(len(poles), k=-1)  # [j, i]: pole j lies above root i
    ends = np.append(poles[1:], poles[-1] + weights.sum() * (1 + 8 * EPS))
    middle = (poles + ends) / 2
    origin = np.where(weights @ (1 / (poles[:, None] - middle)) >= -1, poles, ends)
    gaps = poles[:, None] - origin
    at = middle - origin
    low, high = np.minimum(at, 0), np.maximum(at, 0)
    done = np.zeros(len(poles), bool)
    for _ in range(100):
        inverse = 1 / (gaps - at)
        value = 1 + weights @ inverse
        inverse *= inverse
        slope, right = weights @ inverse, weights @ (inverse * above)
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        # Next guess: two poles, one on each side, with the slopes that the sums have here.
        p, e = poles - origin - at, ends - origin - at
        a, b, c = (p + e) * value - p * e * slope, p * e * value, value - p * (slope - right) - e * right
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        sure = np.abs(step) <= 1e-8 * np.abs(at)  # each step doubles the digits
        new = at + step
        new = np.where((new > low) & (new < high), new, np.where(sure, at, (low + high) / 2))
        at = np.where(done, at, new)
        done |= sure
        if done.all():
            break
    return origin + at, gaps - at


def rank_one_update(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) of V diag(values) V' + change change'."""
    z, vectors = change @ vectors, vectors.copy()
    total = z @ z
    small = 8 * EPS * (values[-1] + total)
    # Of directions with equal eigenvalues, one is turned towards the change; the others don't meet it.
    for i in np.flatnonzero(np.diff(values) <= small):
        if z[i]:
            length = np.hypot(z[i], z[i + 1])
            sin, cos = z[i] / length, z[i + 1] / length
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[cos, sin], [-sin, cos]])
            z[i], z[i + 1] = 0, length
    live = np.abs(z) * np.sqrt(total) > small
    if not live.any():
        return values, vectors
    poles, z = values[live], z[live]
    with np.errstate(divide="ignore", invalid="ignore"):
        roots, away = secular_roots(poles, z * z)
    # The change for which these roots are exact: it keeps the eigenvectors at right angles.
    between = poles[:, None] - poles
    np.fill_diagonal(between, -1)
    turn = np.copysign(np.sqrt(np.abs((away / between).prod(1))), z)[:, None] / away
    vectors[:, live] = vectors[:, live] @ (turn / np.sqrt((turn * turn).sum(0)))
    values = values.copy()
    values[live] = roots
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """The eigenvalues and eigenvectors of a scatter matrix, and the number and mean of its rows."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def take(self, n: int, mean: np.ndarray, changes: np.ndarray) -> None:
        """Add `n` rows with this mean, whose scatter is changes' changes."""
        both, away = self.n + n, mean - self.mean
        for change in [*changes, away * np.sqrt(self.n * n / both)]:
            if change.any():
                self.values, self.vectors = rank_one_update(self.values, self.vectors, change)
        self.n, self.mean = both, self.mean + away * (n / both)

    def add_rows(self, rows: np.ndarray) -> None:
        mean = rows.mean(0)
        self.take(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def add_spectrum(self, other: Spectrum) -> None:
        self.take(other.n, other.mean, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)


def reduced(parts: DataFrame, combine: Callable[[pd.DataFrame], pd.DataFrame]) -> list:
    """The partial results `parts` (with a column `place`) combined to at most one row, FAN_IN at a time."""
    parts = stored(parts, "partial")
    n = parts.count()
    while n > 1:
        groups = -(-n // FAN_IN)
        group = F.pmod(F.xxhash64("place"), F.lit(groups)) if groups > 1 else F.lit(0)
        parts = stored(parts.groupBy(group.alias("group")).applyInPandas(combine, parts.schema), "partial")
        n = parts.count()
    return parts.collect()


def fitted_spectrum(vectors: DataFrame, size: int) -> list:
    """At most one row: n, the exact sum of every component, and the spectrum found by rank-one updates."""
    schema = "place long, sums array<long>, n long, mean array<double>, eigenvalues array<double>, eigenvectors array<double>"

    def row(place: int, sums: np.ndarray, s: Spectrum) -> pd.DataFrame:
        return pd.DataFrame({"place": [place], "sums": [sums], "n": [s.n], "mean": [s.mean], "eigenvalues": [s.values], "eigenvectors": [s.vectors.ravel()]})

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, whole = np.zeros(size, np.int64), Spectrum.empty(size)
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(0), size)
                sums += x.sum(0, dtype=np.int64)
                whole.add_rows(x.astype(float))
        if whole.n:
            yield pa.RecordBatch.from_pandas(row(TaskContext.get().partitionId(), sums, whole), preserve_index=False)

    def combine(parts: pd.DataFrame) -> pd.DataFrame:
        whole = Spectrum.empty(size)
        for n, mean, values, basis in zip(parts["n"], parts["mean"], parts["eigenvalues"], parts["eigenvectors"]):
            whole.add_spectrum(Spectrum(n, mean, values, basis.reshape(size, size)))
        return row(int(parts["place"].min()), np.stack(parts["sums"]).sum(0), whole)

    return reduced(vectors.select("x").mapInArrow(fit, schema), combine)


def refined(vectors: DataFrame, size: int, n: int, sums: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and eigenvectors of the covariance, by a Rayleigh-Ritz step in `basis`."""
    basis = np.linalg.qr(basis)[0]
    mean = sums / n

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            y = (matrix(batch.column(0), size) - mean) @ basis
            total += y.T @ y
        yield pa.RecordBatch.from_pydict({"place": pa.array([TaskContext.get().partitionId()]), "products": pa.array([total.ravel()], pa.list_(pa.float64()))})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"place": [int(parts["place"].min())], "products": [np.stack(parts["products"]).sum(0)]})

    row, = reduced(vectors.select("x").mapInArrow(project, "place long, products array<double>"), add)
    values, turn = np.linalg.eigh(np.array(row["products"]).reshape(size, size) / n)
    return np.maximum(values[::-1], 0), (basis @ turn)[:, ::-1]


def whitened_vectors(rows: DataFrame, components: int = 8, scale: int = 1024, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per usable row and component up to `components`: id, component, n, deviation, whitened, explained, identity_error.

    Vectors count in units of 1/scale, rounded down. `deviation` is the exact sum over dimensions of
    (n * x - sum of x)**2; `whitened` has unit variance and no correlation between components;
    `explained` is the component's part of the variance; `identity_error` is how far the
    measured covariance of `whitened` is from that.
    """
    spark = rows.sparkSession
    ship_package(spark)
    vectors, size = whole_vectors(rows, vector, scale, F.col(f"`{key}`").alias("id"))
    schema = "id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    found = fitted_spectrum(vectors, size) if size else []
    if not found:
        return spark.createDataFrame([], schema)
    n, sums = found[0]["n"], np.array(found[0]["sums"])
    values, basis = refined(vectors, size, n, sums, np.array(found[0]["eigenvectors"]).reshape(size, size))
    k = min(components, size)
    spread = values[:k] > 1e-12 * values[0]
    onto = basis[:, :k] / np.sqrt(np.where(spread, values[:k], 1))
    mean = sums / n
    # n * x - sum = n * y - rest, with small y: its square is exact in three whole sums.
    near = np.rint(mean).astype(np.int64)
    rest = sums - n * near

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), size)
            y = x.astype(np.int64) - near
            white = ((x - mean) @ onto).ravel()
            lists = pa.ListArray.from_arrays(np.arange(0, len(white) + 1, k, dtype=np.int32), pa.array(white, mask=np.tile(~spread, len(x))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((y * y).sum(1)), pa.array(y @ rest), lists], ["id", "square", "product", "white"])

    flat = stored(vectors.select(F.col("id").cast("bigint"), "x").mapInArrow(apply, "id bigint, square bigint, product bigint, white array<double>"), "whitened")
    pairs = [(i, j) for i in range(k) for j in range(i, k) if spread[i] and spread[j]]
    white = [F.get("white", F.lit(i)) for i in range(k)]
    measured = flat.agg(*[F.covar_pop(white[i], white[j]) for i, j in pairs]).first() if pairs else []
    error = max((abs(c - (i == j)) for c, (i, j) in zip(measured, pairs)), default=None)
    exact = lambda v: F.lit(str(v)).cast("decimal(38,0)")
    deviation = exact(n * n) * F.col("square") - exact(2 * n) * F.col("product") + exact(sum(int(r) ** 2 for r in rest))
    explained = F.array(*[F.lit(float(v / values.sum())) if values.sum() > 0 else F.lit(None).cast("double") for v in values[:k]])
    return flat.select("id", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("white").alias("place", "whitened")).select(
        "id", (F.col("place") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))
