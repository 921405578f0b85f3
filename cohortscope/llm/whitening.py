"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the vectors' covariance V are found without
forming V: each pass over the vectors multiplies it with a narrow block,
``V Q = Xᵀ(X Q) / n`` with centred X. A Chebyshev polynomial of V, built up
by its recurrence from one pass to the next, damps all of the spectrum below
the wanted part. After every step the block is orthogonalised (QR), and since
the recurrence is linear, the step before it is carried along by the same
triangular factor, so nothing is lost to rounding however far eigenvalues
lie apart. The product that the next step needs also gives the
Rayleigh-Ritz pairs and their residuals, so every pass tells whether the
result is certified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.tables import corpus_settings, stored

#: Vectors are fixed-point numbers with this many steps to one, so that sums and deviations are exact.
STEPS = 64

#: Residual, as a share of the largest eigenvalue, below which a pair counts as found.
CERTIFIED = 2e-15

#: Passes after which the filter adapts to what is known about the spectrum.
CYCLE = 12

#: Passes after which the search gives up; flat spectra need some dozens.
MOST_PASSES = 2000


@dataclass(frozen=True)
class Whitening:
    """Leading components of ``n`` vectors: ``sums`` of their fixed-point
    entries per dimension, ``vectors`` (a column each) and ``values`` of the
    covariance, each one's ``explained`` share of the variance, and the
    largest ``error`` of the whitened covariance against the identity."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    error: float


def fixed_point(embeddings: DataFrame) -> DataFrame:
    """The vectors of ``embeddings`` (``vec_id``, ``embedding``) in blocks of many rows.

    Entries become ``floor(64 * c)``. A vector that is null or empty, or holds
    a null, infinite or undefined entry, drops out. Vectors of different
    lengths are an error.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            length = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
            entries = pc.list_flatten(column).cast(pa.float64()).to_numpy(zero_copy_only=False)
            unfit = np.concatenate([[0], np.cumsum(~np.isfinite(entries))])
            ends = np.cumsum(length)
            kept = (length > 0) & (unfit[ends] == unfit[ends - length])
            if not kept.any():
                continue
            size = int(length[kept][0])
            if (length[kept] != size).any():
                raise ValueError("embeddings have different lengths")
            x = np.floor(STEPS * entries[np.repeat(kept, length)])
            if np.abs(x).max() >= 2.0 ** 52:
                raise ValueError("an embedding's entry is too large")
            ids = batch.column("vec_id").filter(pa.array(kept))
            yield pa.RecordBatch.from_arrays(
                [pa.array([size], pa.int32()), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                 pa.array([x.astype("<i8").tobytes()], pa.binary())], ["size", "ids", "x"])

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    return embeddings.select("vec_id", "embedding").mapInArrow(pack, f"size int, ids array<{kind}>, x binary")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for size, x in zip(batch.column("size").to_pylist(), batch.column("x"), strict=True):
            yield np.frombuffer(x.as_buffer(), "<i8").reshape(-1, size)


def _summed(blocks: DataFrame, per_task, kind: str) -> np.ndarray:
    """The sum of an array that ``per_task`` makes of a task's blocks; it is as large as the model, not the data."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for x in _rows(batches):
            part = per_task(x)
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], ["cell", "v"])

    cells = blocks.select("size", "x").mapInArrow(run, f"cell long, v {kind}").groupBy("cell").agg(F.sum("v").alias("v"))
    found = cells.toPandas().sort_values("cell")
    return found["v"].to_numpy()


class _Edge:
    """A lower bound of the spectrum from Lanczos steps with one vector that rides along in every pass."""

    def __init__(self, size: int, rng: np.random.Generator):
        first = rng.standard_normal(size)
        self._basis = [first / np.linalg.norm(first)]
        self._diagonal: list[float] = []
        self._beside: list[float] = []
        self.bound = 0.0

    @property
    def vector(self) -> np.ndarray:
        return self._basis[-1]

    def step(self, product: np.ndarray) -> None:
        if len(self._basis) > len(self._diagonal) and len(self._diagonal) < 2 * CYCLE:
            self._diagonal.append(float(self.vector @ product))
            basis = np.stack(self._basis, axis=1)
            rest = product - basis @ (basis.T @ product)
            rest -= basis @ (basis.T @ rest)
            beta = float(np.linalg.norm(rest))
            small = np.diag(self._diagonal) + np.diag(self._beside, 1) + np.diag(self._beside, -1)
            self.bound = max(0.0, self.bound, float(np.linalg.eigvalsh(small)[0]) - beta)
            if beta > 1e-8 * abs(self._diagonal[0]):
                self._basis.append(rest / beta)
                self._beside.append(beta)


def leading_pairs(multiply, size: int, wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their unit eigenvectors of a
    positive semidefinite matrix that is known by its products alone."""
    rng = np.random.default_rng(seed)
    width = min(size, wanted + max(4, wanted // 2))
    q = np.linalg.qr(rng.standard_normal((size, width)))[0]
    earlier: np.ndarray | None = None
    edge = _Edge(size, rng)
    low = high = 0.0
    best, since = np.inf, 0
    for passed in range(MOST_PASSES):
        product = multiply(np.column_stack([q, edge.vector]))
        edge.step(product[:, -1])
        product = product[:, :-1]
        inner = q.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors = q @ turn
        residual = np.linalg.norm((product @ turn - vectors * values)[:, :wanted], axis=0).max()
        top = max(values[0], np.finfo(float).tiny)
        since = 0 if residual < 0.5 * best else since + 1
        best = min(best, residual)
        # rounding may keep residuals a little above the mark: then they no longer fall
        if residual <= CERTIFIED * top or (since >= 4 and residual <= 100 * CERTIFIED * top):
            return values[:wanted], vectors[:, :wanted]
        if passed % CYCLE == 0:  # a new polynomial, which starts from the current block
            low, high = edge.bound, max(values[-1], 1.001 * edge.bound, 1e-10 * top)
            earlier = None
        step = (product - (low + high) / 2 * q) / ((high - low) / 2)
        following, r = np.linalg.qr(step if earlier is None else 2 * step - earlier)
        earlier = np.linalg.solve(r.T, q.T).T if np.linalg.cond(r) < 1e8 else None
        q = following
    raise ArithmeticError("the eigenvectors did not converge")


def fit(blocks: DataFrame, components: int = 32) -> Whitening | None:
    """The leading components of :func:`fixed_point` vectors; None if there are no vectors.

    Directions without variance have no whitened form, so there can be fewer
    components than asked for, or none.
    """
    shape = blocks.agg(F.min("size"), F.max("size"), F.sum(F.size("ids"))).first()
    if shape[0] is None:
        return None
    size, n = shape[0], shape[2]
    if size != shape[1]:
        raise ValueError("embeddings have different lengths")
    sums = _summed(blocks, lambda x: x.sum(axis=0), "long")
    if n * max(1, int(np.abs(sums).max())) >= 1 << 62:
        raise ValueError("too many vectors for exact deviations")
    mean = sums / n

    def multiply(q: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            y = x - mean
            return y.T @ (y @ q)

        return _summed(blocks, product, "double").reshape(q.shape) / n

    total = _summed(blocks, lambda x: np.square(x - mean).sum(axis=0), "double").sum() / n
    values, vectors = leading_pairs(multiply, size, min(components, size))
    found = values > max(values[0], 0.0) * size * 1e-14
    values, vectors = values[found], vectors[:, found]
    if not len(values):
        return Whitening(n, sums, vectors, values, values, 0.0)
    scaled = vectors / np.sqrt(values)
    error = float(np.abs(scaled.T @ multiply(scaled) - np.eye(len(values))).max())
    return Whitening(n, sums, vectors, values, values / total, error)


def _deviation(y: np.ndarray) -> pa.Array:
    """The sum of squares of each row of integers, exactly."""
    largest = int(np.abs(y).max()) if y.size else 0
    if largest * largest * y.shape[1] >= 1 << 63:
        y = y.astype(object)
    return pa.array((y * y).sum(axis=1).tolist(), pa.int64())


def whiten(blocks: DataFrame, fitted: Whitening) -> DataFrame:
    """Every vector's coordinates on the components, scaled to unit variance.

    A row per vector and component (from 1): ``vec_id``, ``component``, ``n``,
    ``deviation`` (the sum over dimensions of ``(n * x - sum)²``, exact, with x
    in fixed point), ``whitened``, ``explained`` and ``identity_error``.
    """
    k = len(fitted.values)
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scaled = fitted.vectors / np.sqrt(fitted.values)
        for batch in batches:
            for ids, x in zip(batch.column("ids"), _rows([batch]), strict=True):
                for i in range(0, len(x), 2000):
                    y = fitted.n * x[i:i + 2000] - fitted.sums
                    m, repeat = len(y), pa.array(np.repeat(np.arange(len(y)), k))
                    yield pa.RecordBatch.from_arrays([
                        ids.values.slice(i, m).take(repeat), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                        pa.array(np.full(m * k, fitted.n)), _deviation(y).take(repeat),
                        pa.array((y / fitted.n @ scaled).reshape(-1)), pa.array(np.tile(fitted.explained, m)),
                        pa.array(np.full(m * k, fitted.error))], names)

    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    return blocks.select("size", "x", "ids").mapInArrow(
        project, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, "
        "identity_error double").where(F.lit(k > 0))


def whitened_embeddings(embeddings: DataFrame, components: int = 32) -> DataFrame:
    """Fit the leading components on all ``embeddings`` and return :func:`whiten` of them.

    Rows that share a ``vec_id`` are vectors of their own, and a null
    ``vec_id`` stays null. Without vectors, or if all are equal, the result is
    empty. Other columns are ignored.
    """
    with corpus_settings(embeddings.sparkSession):
        blocks = stored(fixed_point(embeddings), "vectors")
        fitted = fit(blocks, components)
    if fitted is None:
        nothing = np.zeros(0)
        fitted = Whitening(0, nothing, nothing, nothing, nothing, 0.0)
    return whiten(blocks, fitted)


def whitened_table(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened coordinates of all ``embeddings`` on their 32 leading components."""
    return whitened_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))
