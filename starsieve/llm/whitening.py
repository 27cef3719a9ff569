"""Whiten embeddings with principal components found by Golub-Kahan-Lanczos bidiagonalisation.

Vectors become integers first (entries times a scale, rounded down), and the components are fitted on
each different integer vector once. With X for their rows less the mean, every step multiplies X by a
direction v and X' by the outcome u, in one pass over the rows. The u are as long as the table and
never stored: each is X times a short vector, so that they are kept orthogonal by passes as well. After
as many steps as there are dimensions, the singular vectors of a small bidiagonal matrix give the
components and their deviations.

Rows whose vector is null or empty, holds a null or non-finite entry, or has another length than most
are left out. Repeated rows are whitened each. A table without two different vectors has no component
and gives no row, and neither does an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.session import fresh_dir, ship_package

SCHEMA = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def _summed(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of part(vectors) over all blocks of vectors, combined before it reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data in batch.column("data"):
                own = part(np.frombuffer(data.as_buffer(), "<i8").reshape(-1, width))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "value": total})

    kind = "long" if part(np.zeros((0, width), np.int64)).dtype == np.int64 else "double"
    found = blocks.mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(found)])


def bidiagonalise(width: int, size: float, product: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, float, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """(V, B) with orthonormal columns V and X V = U B, for a matrix X with ``width`` columns.

    ``product(P, p)`` gives (XP)'Xp, the squared length of Xp, and X'Xp. ``size`` is the length of X as
    one long vector. U itself is X times the columns that P collects.
    """
    rng, tiny = np.random.default_rng(7), 1e-13 * size
    v_all, p_all, z_all = (np.zeros((width, 0)) for _ in range(3))
    b = np.zeros((width, width))

    def apart(w: np.ndarray) -> np.ndarray:
        for _ in range(2):
            w = w - v_all @ (v_all.T @ w)
        return w

    v = apart(rng.standard_normal(width))
    v /= np.linalg.norm(v)
    p = v
    for k in range(width):
        for _ in range(3):
            shared, square, z = product(p_all, p)
            p, z, left = p - p_all @ shared, z - z_all @ shared, square - shared @ shared
            # Where much was taken away, what is left isn't exact enough yet.
            if left > 0.5 * square or square <= tiny**2:
                break
        alpha = np.sqrt(max(left, 0.0))
        p, z, alpha = (p / alpha, z / alpha, alpha) if alpha > tiny else (0 * p, 0 * z, 0.0)
        b[k, k] = alpha
        v_all, p_all, z_all = (np.column_stack(x) for x in ((v_all, v), (p_all, p), (z_all, z)))
        if k + 1 == width:
            break
        w = apart(z)
        beta = np.linalg.norm(w)
        if beta > tiny:
            b[k, k + 1] = beta
            v = w / beta
            p = v - beta * p
        else:  # all that this start can reach is found: go on in a new direction
            v = apart(rng.standard_normal(width))
            v /= np.linalg.norm(v)
            p = v
    return v_all, b


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """Per usable row and component: the whitened value, and how the components describe the table.

    ``n`` is the number of different integer vectors, ``deviation`` the row's squared distance from
    their mean times n squared (null beyond the range of a long), ``explained`` the component's share of
    the variance, and ``identity_error`` how far the whitened vectors' covariance is from the identity.
    """
    spark = rows.sparkSession
    ship_package(spark)
    result = f"{key} {rows.schema[key].dataType.simpleString()}, {SCHEMA}"
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    usable = rows.select(F.col(key), F.col(vector).cast("array<double>").alias("x")).where(F.forall("x", finite) & (F.size("x") > 0))
    lengths = usable.groupBy(F.size("x").alias("d")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("d")).first()
    if not lengths:
        return spark.createDataFrame([], result)
    width = lengths["d"]
    whole = usable.where(F.size("x") == width).withColumn("x", F.transform("x", lambda c: F.floor(c * F.lit(float(scale)))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"data": [_matrix(batch.column("x"), width).astype("<i8").tobytes()]})

    path = fresh_dir(spark, "vectors")
    whole.select("x").distinct().mapInArrow(pack, "data binary").write.parquet(path)
    blocks = spark.read.parquet(path)

    counted = _summed(blocks, width, lambda x: np.append(x.sum(axis=0), len(x)))
    total, n = counted[:-1], int(counted[-1])
    centred = lambda x: (n * x - total) / n
    variance = float(_summed(blocks, width, lambda x: np.array([(centred(x) ** 2).sum()]))[0]) / n

    def product(known: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
        def part(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            u = x @ p
            return np.concatenate([(x @ known).T @ u, [u @ u], x.T @ u])

        sums = _summed(blocks, width, part)
        return sums[: known.shape[1]], float(sums[known.shape[1]]), sums[known.shape[1] + 1 :]

    if not variance:
        return spark.createDataFrame([], result)
    v, b = bidiagonalise(width, np.sqrt(variance * n), product)
    _, singular, right = np.linalg.svd(b)
    values = singular**2 / n
    kept = np.flatnonzero(values[:components] > 1e-20 * variance)
    projection = v @ right[kept].T / np.sqrt(values[kept])
    explained = values[kept] / variance

    def spread(x: np.ndarray) -> np.ndarray:
        w = centred(x) @ projection
        return (w.T @ w).ravel()

    error = float(np.abs(_summed(blocks, width, spread).reshape(len(kept), -1) / n - np.eye(len(kept))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, k = _matrix(batch.column("x"), width), len(kept)
            apart = n * x - total
            fits = ((apart.astype(float)) ** 2).sum(axis=1) < 2.0**63 - 2.0**12
            columns = {
                key: batch.column(key).take(pa.array(np.repeat(np.arange(len(x)), k))),
                "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                "n": np.full(len(x) * k, n),
                "deviation": pa.array(np.repeat((apart * apart).sum(axis=1), k), mask=~np.repeat(fits, k)),
                "whitened": (apart / n @ projection).ravel(),
                "explained": np.tile(explained, len(x)),
                "identity_error": np.full(len(x) * k, error),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return whole.mapInArrow(project, result)
