"""Replays with eviction where some transactions carry wrong dates; all rows are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from tests.models import stream_alerts_model
from vigil.functions.scalars import timer_ms
from vigil.operators.eviction import eviction_marks
from vigil.plans.replay import scored_window_values
from vigil.schemas import RULE_SCHEMA, TXN_SCHEMA

SECOND = 1_000_000
DURATION = 300


def made_up_rows(n, far):
    pick = random.Random(7)
    start, rows = 50_000_000, []
    for k in range(n):
        at = start + 13 * k
        shift = pick.choice([0, 0, 0, -pick.randint(0, 900), pick.randint(1, 60), pick.randint(200, 2000) if k % 41 == 0 else 0])
        created = far.get(k, at + shift)
        rows.append((at * SECOND + k, k, k % 2, None, float(k % 9), created, "GOLD"))
    return rows


@pytest.mark.parametrize("method", ["pairs", "ranges"])
@pytest.mark.parametrize("kind", ["SUM", "MAX"])
def test_wrong_dates_equal_the_definition(spark, method, kind):
    far = {5: 10**12, 40: -(1 << 63), 41: (1 << 63) - 1, 120: 10**17, 200: 50_030_000, 201: 50_900_000}
    rows = made_up_rows(420, far)
    rules = [(1, kind, 20.0, DURATION, "GOLD")]
    txns = spark.createDataFrame(rows, TXN_SCHEMA)
    values = scored_window_values(txns, spark.createDataFrame(rules, RULE_SCHEMA), retention="evict", method=method)
    names = TXN_SCHEMA.fieldNames()
    model = stream_alerts_model(
        [dict(zip(names, row, strict=True)) for row in rows], [{"seq": 1, "card_type": "GOLD", "type": kind, "amount": 20.0, "duration": DURATION}],
        hold_back=False,
    )
    assert {r.seq: r.agg_value for r in values.collect()} == {seq: value for seq, (value, _) in model.items()}


def test_one_wrong_date_makes_no_other_row_late(spark):
    rows = [(k * SECOND, k, 1, None, 1.0, k if k != 10 else 10**9, "GOLD", DURATION) for k in range(2000)]
    scored = spark.createDataFrame(rows, "seq long, id long, user_id long, receiver long, amount float, created_at long, card_type string, duration int")
    assert [r.seq for r in eviction_marks(scored).where("late").collect()] == [10 * SECOND]


def test_timers_beyond_64_bits_are_null(spark):
    row = spark.range(1).select(timer_ms(F.lit(10**17)).alias("far"), timer_ms(F.lit(5)).alias("near")).first()
    assert (row.far, row.near) == (None, 5000)
