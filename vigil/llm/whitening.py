"""Whitening of embeddings with an exact covariance.

Components become integers, and each dimension, less its smallest value, is cut into
bit planes: one bit for each row, packed into 64-bit words. The sum of products of two
dimensions is then the number of bits that two planes share, weighted by the planes'
places. These counts add up exactly in any order, so the covariance is centred in
whole numbers and does not depend on how the rows are spread. Only the eigenvectors
are found in floating point.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.session import save_table

PLANE_ROWS = 1 << 16
LARGEST = float(1 << 60)
LIMB_BITS = 24  # counts of planes whose places differ by less than this share one 64-bit sum


@dataclass
class Whitening:
    """What whitens an integer vector x: (x - sums / n) projected on each component, over its deviation."""

    n: int
    sums: list[int]
    lows: list[int]
    highs: list[int]
    components: np.ndarray  # one row for each component
    eigenvalues: np.ndarray
    trace: float


def complete(vector: Column) -> Column:
    """Whether a vector has components and each is a finite number."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < math.inf)), F.lit(False))


def filled_up(vector: str, dims: int) -> Column:
    """The vector as doubles, with zeros after its end."""
    return F.concat(F.col(vector).cast("array<double>"), F.array_repeat(F.lit(0.0), F.lit(dims) - F.size(vector)))


def integer_components(vector: Column, scale: int, shift: int) -> Column:
    """floor(scale * c) + shift; products beyond ``LARGEST`` count as that."""

    def whole(c: Column) -> Column:
        return F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c * scale))).cast("long") + shift

    return F.transform(vector, whole)


def plane_counts(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(place, counts) of the bits that the planes of each two columns share, by the sum of their places."""
    rows, dims = values.shape
    bits = [int(column.max(initial=0)).bit_length() for column in values.T]
    owners = np.repeat(np.arange(dims), bits)
    places = np.concatenate([np.arange(b) for b in bits]).astype(np.int64)
    packed = np.zeros((len(owners), -(-rows // 64) * 8), np.uint8)
    for plane, (owner, place) in enumerate(zip(owners, places, strict=True)):
        own = np.packbits(((values[:, owner] >> place) & 1).astype(np.uint8))
        packed[plane, : len(own)] = own
    words = packed.view(np.uint64)
    counts = np.zeros((2 * max(bits, default=0), dims, dims), np.int64)
    for plane, (owner, place) in enumerate(zip(owners, places, strict=True)):
        shared = np.bitwise_count(words[plane] & words).sum(axis=1, dtype=np.int64)
        np.add.at(counts, (places + place, owner, owners), shared)
    yield from enumerate(counts)


def _matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _scatter(vectors: DataFrame, lows: list[int]) -> list[list[int]]:
    """Sums over all rows of the products of every two dimensions, each less its smallest value."""
    dims = len(lows)
    upper = np.triu_indices(dims)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limbs: dict[int, np.ndarray] = {}
        for batch in batches:
            for low in range(0, batch.num_rows, PLANE_ROWS):
                values = _matrix(batch.column(0).slice(low, PLANE_ROWS), dims) - np.array(lows)
                for place, counts in plane_counts(values):
                    limb, inside = divmod(place, LIMB_BITS)
                    limbs[limb] = limbs.get(limb, 0) + (counts[upper] << inside)
        for limb, sums in limbs.items():
            size = len(sums)
            columns = [np.full(size, limb, np.int32), upper[0].astype(np.int32), upper[1].astype(np.int32), sums]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["limb", "i", "j", "total"])

    sums = vectors.select("x").mapInArrow(count, "limb int, i int, j int, total bigint")
    out = [[0] * dims for _ in range(dims)]
    for row in sums.groupBy("limb", "i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        out[row.i][row.j] += int(row.total) << (LIMB_BITS * row.limb)
        out[row.j][row.i] = out[row.i][row.j]
    return out


def fit_whitening(distinct: DataFrame, most_components: int = 16) -> Whitening | None:
    """Fit on vectors of whole numbers: equally long arrays in the column ``x``, each there once.

    The driver receives sums for each pair of dimensions, never rows. Directions in which the vectors
    do not differ, or too little beside the widest one for double precision, are left out. None without any vector.
    """
    each = distinct.select(F.posexplode("x").alias("dim", "v")).groupBy("dim")
    totals = each.agg(F.count("v").alias("n"), F.sum(F.col("v").cast("decimal(38,0)")).alias("s"), F.min("v").alias("low"), F.max("v").alias("high"))
    stats = totals.orderBy("dim").collect()
    if not stats:
        return None
    n, lows, dims = stats[0].n, [row.low for row in stats], len(stats)
    sums = [int(row.s) for row in stats]
    above = [s - n * low for s, low in zip(sums, lows, strict=True)]
    products = _scatter(distinct, lows)
    covariance = np.array([[(n * products[i][j] - above[i] * above[j]) / n**2 for j in range(dims)] for i in range(dims)])
    values, directions = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    order = np.argsort(-values, kind="stable")[:most_components]
    order = order[values[order] > trace * dims * np.finfo(float).eps]
    return Whitening(n, sums, lows, [row.high for row in stats], directions[:, order].T, values[order], trace)


def _centred(values: np.ndarray, fitted: Whitening) -> np.ndarray:
    """n * x - sums, exact: as 64-bit numbers where they and the sum of their squares fit, else as Python's."""
    reach = max(fitted.n * (high - low) for low, high in zip(fitted.lows, fitted.highs, strict=True))
    kind = np.int64 if len(fitted.lows) * reach**2 < 1 << 63 else object
    shifted = values - np.array(fitted.lows)
    above = np.array([s - fitted.n * low for s, low in zip(fitted.sums, fitted.lows, strict=True)], kind)
    return shifted.astype(kind) * fitted.n - above


def _whiten(centred: np.ndarray, fitted: Whitening) -> np.ndarray:
    return (centred / fitted.n).astype(float) @ (fitted.components / np.sqrt(fitted.eigenvalues)[:, None]).T


def identity_error(distinct: DataFrame, fitted: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    dims, size = len(fitted.lows), len(fitted.eigenvalues)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            white = _whiten(_centred(_matrix(batch.column(0), dims), fitted), fitted)
            total += white.T @ white
        i, j = np.indices((size, size), np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], names=["i", "j", "total"])

    sums = distinct.select("x").mapInArrow(products, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    return max((abs(row.total / fitted.n - (row.i == row.j)) for row in sums.collect()), default=0.0)


def whiten(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 64, shift: int = 1_000_000, most_components: int = 16
) -> DataFrame:
    """Rows (key, component, n, deviation, whitened, explained, identity_error), one for each vector and component.

    Components c become floor(``scale`` * c) + ``shift``. Rows without a complete vector are left out, and so are
    the rest's other columns; repeated rows and keys each give their own results, but count once in the fit.
    Shorter vectors count as if filled up with zeros. ``deviation`` is the exact sum of (n * x - sums)^2.
    """
    kind = rows.schema[key].dataType.simpleString()
    schema = f"key {kind}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    full = rows.select(F.col(key).alias("key"), F.col(vector).alias("x")).where(complete(F.col("x")))
    dims = full.agg(F.max(F.size("x"))).first()[0]
    table = save_table(full.select("key", integer_components(filled_up("x", dims or 0), scale, shift).alias("x")), "whitening-rows")
    distinct = save_table(table.select("x").distinct(), "whitening-vectors")
    fitted = fit_whitening(distinct, most_components)
    if fitted is None:
        return rows.sparkSession.createDataFrame([], schema)
    error = identity_error(distinct, fitted)
    size = len(fitted.eigenvalues)
    explained = fitted.eigenvalues / fitted.trace if size else fitted.eigenvalues

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = _centred(_matrix(batch.column(1), dims), fitted)
            deviation = [Decimal(int(d)) for d in (centred * centred).sum(axis=1)]
            each = np.repeat(np.arange(batch.num_rows), size)
            n = len(each)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), batch.num_rows)),
                    pa.array(np.full(n, fitted.n)), pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(each)),
                    pa.array(_whiten(centred, fitted).ravel()), pa.array(np.tile(explained, batch.num_rows)), pa.array(np.full(n, error)),
                ],
                names=["key", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return table.mapInArrow(project, schema)
