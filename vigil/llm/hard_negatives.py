"""Hard negatives: rows of another label that score almost as high as a known positive.

Scores are inner products of whole numbers. Every row stores its angles to a few
reference directions. By the triangle inequality, the angle between two vectors lies
between the difference and the sum of their angles to any direction. Its cosine
times both norms therefore bounds the score, for single rows as for runs of rows
sorted by angle. Only runs whose bounds overlap the window of scores that an anchor still
looks for are scored. The bounds allow for rounding and never exclude a result.

Anchors are searched in parts of bounded size, each part sent to all tasks; every task keeps
the best few rows for each search, and Spark merges them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.whitening import complete, filled_up
from vigil.session import save_table

DIRECTIONS = 16
PART_ANCHORS = 20_000
RUN_ROWS = 512
TILE = 1024
LARGEST = 1 << 26  # components beyond this count as this, so that scores fit 64 bits
NO_KEY = np.iinfo(np.int64).max  # sorts last
ROUNDING = 1e-5  # radians
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


@dataclass
class Anchors:
    """Vectors to search for, with their keys, labels and angles."""

    rows: np.ndarray
    keys: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    angles: np.ndarray


@dataclass
class Searches:
    """What to look for: the best ``most`` rows with a score from ``low`` to ``high``, of the anchor's label or of others."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    most: int


def angles_to(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angles in radians; vectors without length stand at a right angle to everything."""
    norms = np.linalg.norm(vectors, axis=1)[:, None] * np.linalg.norm(directions, axis=1)
    return np.arccos(np.clip(np.divide(vectors @ directions.T, norms, out=np.zeros(norms.shape), where=norms > 0), -1, 1))


def score_bounds(angles: np.ndarray, norms: np.ndarray, low: np.ndarray, high: np.ndarray, shortest: float, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest possible score of each anchor with rows of the given angles and lengths."""
    nearest = np.maximum(angles - high, low - angles).max(axis=1, initial=0) - ROUNDING
    farthest = np.minimum(angles + high, 2 * np.pi - angles - low).min(axis=1, initial=np.pi) + ROUNDING
    most, least = np.cos(np.maximum(nearest, 0)), np.cos(np.minimum(farthest, np.pi))
    upper = norms * most * np.where(most > 0, longest, shortest)
    lower = norms * least * np.where(least > 0, shortest, longest)
    return lower - 1 - 1e-9 * norms * longest, upper + 1 + 1e-9 * norms * longest


class _Best:
    """The best rows of each search so far: highest scores first, then smallest keys."""

    def __init__(self, searches: Searches):
        self.most, self.floor = searches.most, searches.low.copy()
        self.found = np.zeros((3, 0), np.int64)  # search, score, key
        self.new: list[np.ndarray] = []
        self.waiting = 0

    def add(self, search: np.ndarray, score: np.ndarray, key: np.ndarray) -> None:
        self.new.append(np.stack([search, score, key]))
        self.waiting += len(search)
        if self.waiting > 4096 + self.found.shape[1] // 2:
            self.settle()

    def settle(self) -> np.ndarray:
        found = np.concatenate([self.found, *self.new], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found, self.new, self.waiting = found[:, place < self.most], [], 0
        full = found[:, place == self.most - 1]
        self.floor[full[0]] = full[1]
        return self.found


def _search(table: DataFrame, anchors: Anchors, searches: Searches) -> DataFrame:
    """Rows (search, score, key, place): the best rows of the table for each search."""
    norms = np.linalg.norm(anchors.vectors, axis=1)
    dims = anchors.vectors.shape[1]
    sent = table.sparkSession.sparkContext.broadcast((anchors, searches, norms))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, searches, norms = sent.value
        best = _Best(searches)
        for batch in batches:
            rows, labels = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 2))
            keys = pc.fill_null(batch.column(1), int(NO_KEY)).to_numpy(zero_copy_only=False)
            vectors = batch.column(3).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims).astype(float)
            angles = batch.column(4).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
            lengths = np.linalg.norm(vectors, axis=1)
            exact = dims * float(np.abs(vectors).max(initial=0)) * float(np.abs(anchors.vectors).max(initial=0)) < 1 << 53
            for at in range(0, len(rows), RUN_ROWS):
                run = slice(at, at + RUN_ROWS)
                lower, upper = score_bounds(
                    anchors.angles, norms, angles[run].min(axis=0), angles[run].max(axis=0), lengths[run].min(), lengths[run].max()
                )
                open_ = np.flatnonzero((upper[searches.anchor] >= best.floor) & (lower[searches.anchor] <= searches.high))
                for low in range(0, len(open_), TILE):
                    tile = open_[low : low + TILE]
                    own, of = np.unique(searches.anchor[tile], return_inverse=True)
                    if exact:
                        scores = (anchors.vectors[own] @ vectors[run].T).astype(np.int64)
                    else:
                        scores = anchors.vectors[own].astype(np.int64) @ vectors[run].T.astype(np.int64)
                    allowed = (anchors.labels[own][:, None] == labels[run]) == searches.same_label
                    allowed &= anchors.rows[own][:, None] != rows[run]
                    scores, allowed = scores[of], allowed[of]
                    allowed &= (scores >= best.floor[tile][:, None]) & (scores <= searches.high[tile][:, None])
                    search, row = np.nonzero(allowed)
                    if len(search):
                        best.add(tile[search], scores[search, row], keys[run][row])
        found = best.settle()
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], names=["search", "score", "key"])

    order = Window.partitionBy("search").orderBy(F.desc("score"), "key")
    found = table.select("row", "key", "label", "vector", "angles").mapInArrow(scan, "search bigint, score bigint, key bigint")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= searches.most)


def _arrange(rows: DataFrame, dims: int) -> tuple[DataFrame, np.ndarray]:
    """The rows with their angles to reference directions, sorted by the nearest direction and the angle to it.

    Directions are the vectors of at most 16 rows, picked by hash. They decide how much is skipped, never what is found.
    """
    picked = rows.where(F.exists("vector", lambda c: c != 0)).select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(DIRECTIONS)
    directions = np.array([row.vector for row in picked.collect()], float).reshape(-1, dims)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(batch.schema.get_field_index("vector")).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            angles = angles_to(vectors.astype(float), directions)
            ends = np.arange(len(angles) + 1, dtype=np.int32) * len(directions)
            nearest = angles.argmin(axis=1) if len(directions) else np.zeros(len(angles), np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(angles.ravel())), pa.array(nearest.astype(np.int32))],
                names=[*batch.schema.names, "angles", "nearest"],
            )

    measured = rows.mapInArrow(measure, "row bigint, key bigint, label bigint, anchor boolean, vector array<int>, angles array<double>, nearest int")
    order = ["nearest", F.array_min("angles"), "row"]
    return save_table(measured.repartitionByRange(*order).sortWithinPartitions(*order), "negatives-angles"), directions


def _part(table: DataFrame, part: int, parts: int, directions: np.ndarray, dims: int) -> Anchors:
    rows = table.where(F.col("anchor") & (F.pmod(F.xxhash64("row"), F.lit(parts)) == part)).select("row", "key", "label", "vector").collect()
    vectors = np.array([row.vector for row in rows], float).reshape(-1, dims)
    keys = [NO_KEY if row.key is None else row.key for row in rows]
    numbers = (np.array(column, np.int64) for column in ([row.row for row in rows], keys, [row.label for row in rows]))
    return Anchors(*numbers, vectors, angles_to(vectors, directions))


def _key(column: str) -> Column:
    return F.when(F.col(column) != int(NO_KEY), F.col(column))


def mine_negatives(
    rows: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256,
    positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90, part_anchors: int = PART_ANCHORS,
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components c become floor(``scale`` * c). The positives of an anchor (a row for which the condition ``anchor``
    holds) are the best other rows of its label. For each, the best rows of other labels whose score lies between
    ``low_percent`` and ``high_percent`` of the positive's are returned. Ties go to the smaller key.

    Keys and labels are whole numbers. Rows without a label or a complete vector take no part. Rows that repeat a key are rows
    of their own; those without a key come last among equals. Shorter vectors count as if filled up with zeros.
    """
    spark = rows.sparkSession
    own = rows.select(
        F.col(key).cast("bigint").alias("key"), F.col(label).cast("bigint").alias("label"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"), F.col(vector).alias("vector"),
    ).where(F.col("label").isNotNull() & complete(F.col("vector")))
    dims = own.agg(F.max(F.size("vector"))).first()[0]
    if not dims:
        return spark.createDataFrame([], RESULT)

    def whole(c: Column) -> Column:
        return F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c.cast("double") * scale))).cast("int")

    numbered = save_table(
        own.select(F.monotonically_increasing_id().alias("row"), "key", "label", "anchor", F.transform(filled_up("vector", dims), whole).alias("vector")),
        "negatives-rows",
    )
    table, directions = _arrange(numbered, dims)
    parts = -(-table.where("anchor").count() // part_anchors)
    results = []
    for part in range(parts):
        anchors = _part(table, part, parts, directions, dims)
        every, widest = np.arange(len(anchors.rows)), np.full(len(anchors.rows), NO_KEY)
        pairs = _search(table, anchors, Searches(every, -widest, widest, True, positives)).orderBy("search", "place").collect()
        windows = [(p, -(-low_percent * p.score // 100), high_percent * p.score // 100) for p in pairs]
        windows = [(p, low, high) for p, low, high in windows if low <= high]
        if not windows:
            continue
        bounds = (np.array(column, np.int64) for column in ([p.search for p, _, _ in windows], [w[1] for w in windows], [w[2] for w in windows]))
        found = _search(table, anchors, Searches(*bounds, False, negatives))
        asked = spark.createDataFrame(
            [(k, int(anchors.keys[p.search]), p.key, p.score) for k, (p, _, _) in enumerate(windows)],
            "search bigint, anchor_id bigint, positive_id bigint, positive_score bigint",
        )
        results.append(save_table(
            found.join(asked, "search").select(
                _key("anchor_id").alias("anchor_id"), _key("positive_id").alias("positive_id"), F.col("place").alias("rank"),
                _key("key").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
            ),
            "negatives",
        ))
    return reduce(DataFrame.unionAll, results) if results else spark.createDataFrame([], RESULT)
