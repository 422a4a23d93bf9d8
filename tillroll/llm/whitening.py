"""Whitening of embeddings from exact sums.

Entries are read as whole numbers on a fixed scale. Sums of products of two
dimensions are taken from bits: the numbers of a block of rows, shifted to start at
0, are cut into their binary digits, and the digits of one place and dimension are
packed across rows into 64-bit words. The rows where two such digits are both 1 are
the bits of their words' AND, and each counts as much as the digits' places say. The
sums over all rows are whole numbers without any rounding, so the covariance that
follows is exact before its eigenvectors are computed.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Numbers of a block, and its greatest number of rows.
BLOCK, BLOCK_ROWS = 1 << 21, 1 << 13
#: Whole numbers below this are exact in double precision.
LIMIT = float(1 << 53)


def _numbers(batches, scale: float):
    """Blocks of rows: the batch, and its vectors as whole numbers, filled up with 0."""
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)[start:]
            size = max(1, min(BLOCK_ROWS, BLOCK // max(int(lengths.max()), 1)))
            block = batch.slice(start, size)
            lengths = lengths[:size]
            out = np.zeros((len(lengths), int(lengths.max())), np.int64)
            flat = block.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(scale * flat)
            yield block, out
            start += size


def _planes(z: np.ndarray, places: int) -> np.ndarray:
    """Binary digits of numbers from 0, packed across rows: dimension, place, word."""
    rows, width = z.shape
    out = np.zeros((width, places, -(-rows // 64) * 8), np.uint8)
    for k in range(places):
        out[:, k, :-(-rows // 8)] = np.packbits((z >> k & 1).astype(np.uint8), axis=0).T
    return out.view(np.uint64)


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact sums over rows of the products of each two columns of whole
    numbers, as Python integers."""
    rows, width = x.shape
    if not x.size:
        return np.zeros((width, width), object)
    shift = x.min(axis=0)
    z = x - shift
    places = max(1, int(z.max()).bit_length())
    planes = _planes(z, places).reshape(width * places, -1)
    kind = np.int64 if 2 * places + rows.bit_length() < 63 else object
    worth = np.array([1 << k for k in range(places)], dtype=kind)
    sums = np.zeros((width, width), kind)
    for i in range(width):
        for k in range(places):
            both = np.bitwise_count(planes[i * places:] & planes[i * places + k]).sum(axis=1, dtype=np.int64)
            sums[i, i:] += both.reshape(-1, places).astype(kind) @ worth * worth[k]
    sums = np.triu(sums) + np.triu(sums, 1).T
    shift, total = shift.astype(object), z.astype(kind).sum(axis=0).astype(object)
    return sums.astype(object) + np.outer(shift, total) + np.outer(total, shift) + rows * np.outer(shift, shift)


def _summer(scale: float):
    """Each task's sums: row -1 holds those of single columns, and their last the number of rows."""
    def run(batches):
        rows, sums, products = 0, np.zeros(0, object), np.zeros((0, 0), object)
        for _, x in _numbers(batches, scale):
            if (width := x.shape[1]) > (known := len(sums)):
                old = sums, products
                sums, products = np.zeros(width, object), np.zeros((width, width), object)
                sums[:known], products[:known, :known] = old
            rows += len(x)
            sums[:x.shape[1]] += x.astype(object).sum(axis=0)
            products[:x.shape[1], :x.shape[1]] += cross_products(x)
        if rows:
            i, j = np.triu_indices(len(sums))
            values = [*products[i, j], *sums, rows]
            row, column = [*i.tolist(), *[-1] * (len(sums) + 1)], [*j.tolist(), *range(len(sums)), -1]
            yield pa.RecordBatch.from_arrays([pa.array(row, pa.int32()), pa.array(column, pa.int32()), pa.array(
                [Decimal(int(v)) for v in values], pa.decimal128(38, 0))], ["i", "j", "total"])
    return run


def _moments(vectors: DataFrame, scale: float) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, sums and covariance. The driver gets one number for each two
    dimensions, however many rows there are."""
    told = vectors.select("vector").mapInArrow(_summer(scale), "i int, j int, total decimal(38,0)")
    found = {(r["i"], r["j"]): int(r["total"]) for r in told.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}
    n, width = found.get((-1, -1), 0), max([j for _, j in found], default=-1) + 1
    sums = np.array([found[-1, i] for i in range(width)], object)
    covariance = np.zeros((width, width))
    for i in range(width):
        for j in range(i, width):
            # Centred as whole numbers; the division rounds once.
            covariance[i, j] = covariance[j, i] = (n * found.get((i, j), 0) - sums[i] * sums[j]) / (n * n)
    return n, sums, covariance


def _whitener(scale: float, n: int, sums: np.ndarray, axes: np.ndarray):
    """Deviations from the mean, times n, and whitened vectors of each block."""
    wide = max([abs(s) for s in sums.tolist()], default=0)

    def whiten(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = np.pad(x, ((0, 0), (0, len(sums) - x.shape[1])))
        most = n * int(np.abs(x).max(initial=0)) + wide
        kind = np.int64 if most * most * max(len(sums), 1) < 1 << 63 else object
        apart = x.astype(kind) * n - sums.astype(kind)
        return (apart * apart).sum(axis=1), apart.astype(np.float64) / n @ axes

    def run(batches):
        for block, x in _numbers(batches, scale):
            squares, white = whiten(x)
            exact = [Decimal(int(v)) if v < 10 ** 38 else None for v in squares]
            offsets = np.arange(0, white.size + 1, white.shape[1], dtype=np.int32) if white.size else np.zeros(len(x) + 1, np.int32)
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(exact, pa.decimal128(38, 0)),
                                              pa.ListArray.from_arrays(offsets, white.ravel())], ["id", "deviation", "whitened"])

    def scatter(batches):
        total = np.zeros((axes.shape[1],) * 2)
        for _, x in _numbers(batches, scale):
            white = whiten(x)[1]
            total += white.T @ white
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([i.ravel(), j.ravel(), total.ravel()], ["i", "j", "total"])
    return run, scatter


def whiten_vectors(vectors: DataFrame, components: int = 32, scale: float = 64.0, id_column: str = "vec_id",
                   vector_column: str = "embedding") -> DataFrame:
    """One row per usable vector: its id, ``n`` (their number), ``deviation`` (its
    squared distance from the mean, exact, in units of 1 / (n * scale)), ``whitened``
    (its coordinates along the main directions, each with variance 1), ``explained``
    (the share of all variance along each) and ``identity_error`` (how far the
    covariance of the whitened vectors is from the identity at most).

    Entries count in whole steps of 1 / ``scale``, rounded down. Vectors that are
    null or hold nulls, infinite numbers or ones too large to be exact are left out.
    A shorter vector is filled up with zeros. Directions without variance have no
    coordinate, so equal vectors have none at all. Equal rows count each. No usable
    vector gives no rows. A deviation of over 38 digits is null.
    """
    usable = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c * scale) < LIMIT))
    source = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).filter(usable)
    n, sums, covariance = _moments(source, scale)
    values, axes = np.linalg.eigh(covariance) if len(sums) else (np.zeros(0), np.zeros((0, 0)))
    main = np.argsort(-values, kind="stable")[:components]
    main = main[values[main] > max(values, default=0) * len(sums) * np.finfo(float).eps]
    whiten, scatter = _whitener(scale, n, sums, axes[:, main] / np.sqrt(values[main]))
    shares = (values[main] / np.trace(covariance)).tolist() if len(main) else []
    error = 0.0
    if len(main):
        total = np.zeros((len(main),) * 2)
        for r in source.mapInArrow(scatter, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
            total[r["i"], r["j"]] = r["total"]
        error = float(np.abs(total / n - np.eye(len(main))).max())
    kind = source.schema["id"].dataType.simpleString()
    white = source.mapInArrow(whiten, f"id {kind}, deviation decimal(38,0), whitened array<double>")
    return white.select(F.col("id").alias(id_column), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                        F.array(*[F.lit(s) for s in shares]).cast("array<double>").alias("explained"),
                        F.lit(error).alias("identity_error"))


def run_whiten_vectors(spark, tables_dir: str) -> DataFrame:
    """All embeddings along their 32 main directions, a row for each coordinate."""
    found = whiten_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "explained", "identity_error",
                        F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        F.col("explained")[F.col("at")].alias("explained"), "identity_error")
