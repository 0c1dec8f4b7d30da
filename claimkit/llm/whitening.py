"""Whiten embeddings: rotate them to uncorrelated components of variance one.

The principal components come from spectral divide and conquer.  The polar
factor of the covariance shifted by its mean eigenvalue projects on the
directions of the larger and the smaller eigenvalues.  Each of the two
subspaces is split again until single components are left.  Polar factors come
from the dynamically weighted Halley iteration (QDWH), which needs only matrix
products, QR and linear solves.

Spark tasks sum up the covariance and apply the result.  Only matrices whose
size is the number of dimensions reach the driver.

Vectors that are NULL, empty, or hold NULL, non-finite or huge entries (beyond
2**40) are dropped, and so are those of another length than most (of equally
frequent lengths, the greatest stays).  Repeated vectors count once in the
statistics, and each gets its own result.  Directions without variance can't be
scaled to one and give no component, so a table with fewer than two different
vectors gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimkit.llm.shared import written

EPS = np.finfo(float).eps
LARGEST = 2.0 ** 40
# Entries are counted in steps of 1/64, and shifted to be positive.
STEPS, SHIFT = 64, 1_000_000


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: +1 on the directions of
    its positive eigenvalues, -1 on those of its negative ones."""
    x, low, n = a / np.linalg.norm(a), EPS, len(a)
    for _ in range(20):
        # Weights of the best rational step for singular values in [low, 1].
        square = low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        if r > 100:
            both, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))
            step = q / r * x + (p - q / r) / np.sqrt(r) * both[:n] @ both[n:].T
        else:
            step = q / r * x + (p - q / r) * np.linalg.solve(np.eye(n) + r * x.T @ x, x.T).T
        low = min(low * (p + q * square) / (1 + r * square), 1.0)
        change, x = np.linalg.norm(step - x), (step + step.T) / 2
        if 1 - low < 10 * EPS and change < 1e-10:
            break
    return x


def principal_components(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues of a symmetric matrix, falling, and
    their unit eigenvectors as columns."""
    random = np.random.default_rng(0)
    noise = 4 * EPS * np.linalg.norm(a)

    def basis(projector: np.ndarray, size: int) -> np.ndarray:
        # The second pass removes what the first one's rounding left outside.
        q, _ = np.linalg.qr(projector @ random.standard_normal((len(projector), size)))
        return np.linalg.qr(projector @ q)[0]

    def split(part: np.ndarray, directions: np.ndarray, wanted: int) -> list[tuple[float, np.ndarray]]:
        size, mean = len(part), np.trace(part) / len(part)
        shifted = part - mean * np.eye(size)
        if size == 1 or np.linalg.norm(shifted) <= noise:
            return [(mean, v) for v in directions.T[:wanted]]
        upper = (np.eye(size) + polar_factor(shifted)) / 2
        # The mean lies strictly between the eigenvalues, so neither is empty.
        above = min(max(round(np.trace(upper)), 1), size - 1)
        found = []
        for projector, count in ((upper, above), (np.eye(size) - upper, size - above)):
            if len(found) < wanted:
                q = basis(projector, count)
                inner = q.T @ part @ q
                found += split((inner + inner.T) / 2, directions @ q, wanted - len(found))
        return found

    found = split(a, np.eye(len(a)), min(wanted, len(a)))
    vectors = np.column_stack([v / np.linalg.norm(v) for _, v in found])
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Whitening:
    """What whitening a vector needs, and how well it fits."""
    n: int                   # different vectors
    sums: list[int]          # exact sum of every dimension
    mean: np.ndarray
    projection: np.ndarray   # dimensions x components, scaled to variance one
    explained: np.ndarray    # share of the whole variance
    identity_error: float    # of the whitened vectors' own covariance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def steps(vectors: DataFrame) -> DataFrame:
    """Usable rows, with their vector as whole numbers in `x`."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST)) & (F.size("embedding") > 0)
    rows = vectors.select("vec_id", "embedding").filter(F.coalesce(usable, F.lit(False)))
    lengths = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths.width if lengths else 0
    return (rows.filter(F.size("embedding") == width)
            .select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + SHIFT).alias("x")))


def covariance(distinct: DataFrame, n: int, mean: np.ndarray, projection: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the distinct vectors, of their projection when given.
    Every task centres its vectors and sends one matrix."""
    width, size = len(mean), len(mean) if projection is None else projection.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch.column("x"), width) - mean
            centred = centred if projection is None else centred @ projection
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total))], ["line", "products"])

    def add(lines: pa.Table) -> pa.Table:
        total = _matrix(lines.column("products").combine_chunks(), size).sum(axis=0)
        return pa.table({"line": lines.column("line")[:1], "products": pa.array([total])})

    kind = "line int, products array<double>"
    lines = distinct.select("x").mapInArrow(products, kind).groupBy("line").applyInArrow(add, kind).collect()
    return np.array([row.products for row in sorted(lines)]).reshape(size, size) / n


def fit(rows: DataFrame, folder: str, components: int) -> Whitening | None:
    """Learn the whitening of `rows` (see `steps`) from every distinct vector;
    None when there is no variance."""
    distinct = written(rows.select("x").distinct(), f"{folder}/distinct")
    sums = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n")).orderBy("pos").collect()
    if not sums or sums[0].n < 2:
        return None
    n = sums[0].n
    mean = np.array([row.sum / n for row in sums])
    whole = covariance(distinct, n, mean)
    values, vectors = principal_components(whole, components)
    used = values > len(mean) * 4 * EPS * np.linalg.norm(whole)
    projection = vectors[:, used] / np.sqrt(values[used])
    error = np.abs(covariance(distinct, n, mean, projection) - np.eye(used.sum())).max()
    return Whitening(n, [row.sum for row in sums], mean, projection, values[used] / np.trace(whole), float(error))


def whiten(vectors: DataFrame, folder: str, components: int = 16) -> DataFrame:
    """Up to `components` whitened coordinates of every usable row (vec_id,
    embedding): vec_id, `whitened` and `explained` (arrays by falling
    variance), `deviation` (exact squared distance from the mean times n**2,
    NULL beyond the range of a long), `n` and `identity_error`."""
    kind = "vec_id long, whitened array<double>, explained array<double>, deviation long, n long, identity_error double"
    rows = steps(vectors)
    model = fit(rows, folder, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], kind)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"), len(model.mean))
                apart = model.n * x - np.array(model.sums)
                rough = np.square(apart.astype(float)).sum(axis=1)
                exact = pa.array(np.square(apart).sum(axis=1), mask=rough > 2.0 ** 62.99)
                same = [pa.array([value] * batch.num_rows) for value in (model.explained.tolist(), model.n, model.identity_error)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(list((x - model.mean) @ model.projection)), same[0], exact, same[1], same[2]],
                    ["vec_id", "whitened", "explained", "deviation", "n", "identity_error"])

    return rows.mapInArrow(apply, kind)
