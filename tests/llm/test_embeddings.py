"""Whitening and hard negatives against plain numpy and Python versions on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.llm import hard_negatives, whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, n string, row string"
BAD = [None, [1.0, None, 2.0], [float("nan"), 0.0, 0.0], [0.0, float("inf"), 0.0]]


def table(spark, vectors, labels=None, keys=None):
    labels = labels or [k % 3 for k in range(len(vectors))]
    keys = keys or range(len(vectors))
    rows = [(key, vector, label, "extra", "extra", "extra") for key, vector, label in zip(keys, vectors, labels, strict=True)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def random_vectors(n, dims, seed=1):
    made = np.random.default_rng(seed).normal(size=(n, dims)) * np.linspace(1, 3, dims)
    return np.round(made, 3).tolist()


def test_bit_planes_count_products():
    values = np.random.default_rng(2).integers(0, [1, 2, 900, 70_000], (1000, 4))
    total = sum(counts.astype(object) << place for place, counts in whitening.plane_counts(values))
    assert (total == values.T @ values).all()


@pytest.mark.parametrize(("largest", "components"), [(1.0, 3), (1e9, 1)])
def test_whitening_equals_numpy(spark, largest, components):
    vectors = random_vectors(60, 5)
    vectors = [*vectors, *vectors[:9], [largest, 0.0, 0.0, 0.0, 1.0], [2.0], [], *BAD]
    rows = whitening.whiten(table(spark, vectors), most_components=3).collect()
    whole = [[int(np.floor(np.float32(c).astype(float) * 64)) + 1_000_000 for c in [*v, *[0.0] * (5 - len(v))]] for v in vectors[:-4]]
    fit = sorted(set(map(tuple, whole)))
    n, sums = len(fit), [sum(column) for column in zip(*fit, strict=True)]
    centred = [[n * x - s for x, s in zip(v, sums, strict=True)] for v in whole]
    values, directions = np.linalg.eigh(np.cov(np.array(fit, float).T, bias=True))
    assert len(rows) == components * len(whole)
    for row in rows:
        own = centred[row.key]
        expected = (np.array(own, float) / n) @ directions[:, -row.component] / np.sqrt(values[-row.component])
        assert row.n == n and int(row.deviation) == sum(c * c for c in own)
        assert abs(row.whitened) == pytest.approx(abs(expected), abs=1e-6)
        assert row.explained == pytest.approx(values[-row.component] / values.sum()) and row.identity_error < 1e-4


def test_whitening_without_spread(spark):
    assert whitening.whiten(table(spark, BAD)).count() == 0
    assert whitening.whiten(table(spark, [[1.0, 2.0]] * 4)).count() == 0
    one_way = whitening.whiten(table(spark, [[1.0, 2.0], [3.0, 2.0], [5.0, 2.0]])).collect()
    assert {row.component for row in one_way} == {1}


def plain_negatives(vectors, labels, keys, anchors):
    dims = max(len(v) for v in vectors)
    whole = [[int(np.floor(float(np.float32(c)) * 256)) for c in [*v, *[0.0] * (dims - len(v))]] for v in vectors]
    found = []
    for a in anchors:
        scores = [sum(x * y for x, y in zip(whole[a], v, strict=True)) for v in whole]
        order = sorted(range(len(whole)), key=lambda k: (-scores[k], keys[k] is None, keys[k]))
        for p in [k for k in order if labels[k] == labels[a] and k != a][:5]:
            near = [k for k in order if labels[k] != labels[a] and 30 * scores[p] <= 100 * scores[k] <= 90 * scores[p]]
            found += [(keys[a], keys[p], rank, keys[k], scores[p], scores[k]) for rank, k in enumerate(near[:10], 1)]
    return sorted(found, key=repr)


@pytest.mark.parametrize("part_anchors", [20_000, 5])
def test_hard_negatives_equal_plain_search(spark, part_anchors):
    vectors = random_vectors(300, 6, seed=3)
    vectors = [*vectors, *[vectors[0]] * 90, [0.0] * 6, [3.0], [], [5000.0] * 6]
    labels = [k * k % 4 for k in range(len(vectors))]
    keys = [None if k == 77 else k - k % 2 if k > 280 else k for k in range(len(vectors))]
    rows = table(spark, [*vectors, *BAD, vectors[0]], [*labels, 1, 1, 1, 1, None], [*keys, 0, 1, 2, 3, 4])
    found = hard_negatives.mine_negatives(rows, F.col("vec_id") % 20 == 0, part_anchors=part_anchors).collect()
    expected = plain_negatives(vectors, labels, keys, [k for k, key in enumerate(keys) if key is not None and key % 20 == 0])
    assert sorted(map(tuple, found), key=repr) == expected


def test_score_bounds_hold_and_exclude():
    pick = np.random.default_rng(5)
    centre = pick.normal(size=8)
    near, far = centre + 0.05 * pick.normal(size=(50, 8)), pick.normal(size=(20, 8)) - centre
    directions = np.stack([centre, *pick.normal(size=(3, 8))])
    angles, lengths = hard_negatives.angles_to(near, directions), np.linalg.norm(near, axis=1)
    lower, upper = hard_negatives.score_bounds(
        hard_negatives.angles_to(far, directions), np.linalg.norm(far, axis=1), angles.min(axis=0), angles.max(axis=0), lengths.min(), lengths.max()
    )
    scores = far @ near.T
    assert (lower <= scores.min(axis=1)).all() and (upper >= scores.max(axis=1)).all()
    assert (upper < 0.9 * np.linalg.norm(far, axis=1) * lengths.max()).any()


def test_hard_negatives_of_nothing(spark):
    rows = table(spark, random_vectors(8, 3))
    assert hard_negatives.mine_negatives(rows.where("false"), F.lit(True)).count() == 0
    assert hard_negatives.mine_negatives(rows, F.col("vec_id") > 99).count() == 0
