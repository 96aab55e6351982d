"""Approximate reports within their stated error, sampling, rule merging and incremental runs."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import duck
from vigil.operators import approx
from vigil.operators.admission import valid_transactions
from vigil.operators.rules import merge_current_rules
from vigil.plans import incremental, jobs, replay, reports
from vigil.sources.tables import logs_from_dir


@pytest.fixture(scope="module")
def logs(spark, sf_small):
    return logs_from_dir(spark, sf_small)


def _ranks_ok(values, got, q, rows):
    values = sorted(values)
    exact = math.ceil(q * rows)
    lo = values.index(got) + 1
    hi = len(values) - values[::-1].index(got)
    return lo - 0.01 * rows <= exact <= hi + 0.01 * rows


def test_approx_quantiles_within_rank_error(spark, logs, sf_small):
    txns, _ = logs
    con = duck(sf_small)
    lags = {}
    for card, lag in con.sql(
        "SELECT card_type, seq // 1000000 - created_at FROM card_txns WHERE user_id IS NOT NULL AND card_type IS NOT NULL "
        "AND created_at IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)"
    ).fetchall():
        lags.setdefault(card, []).append(lag)
    for r in approx.approx_arrival_lag_quantiles(txns).collect():
        assert r.rows == len(lags[r.card_type])
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _ranks_ok(lags[r.card_type], v, q, r.rows), (r.card_type, q, v)


def test_approx_distinct_within_five_percent(spark, logs):
    txns, _ = logs
    exact = {r.card_type: r.n for r in valid_transactions(txns).groupBy("card_type").agg(F.count_distinct("user_id").alias("n")).collect()}
    for r in approx.approx_distinct_keys_per_card(txns).collect():
        assert abs(r.users - exact[r.card_type]) <= 0.05 * exact[r.card_type]


def test_heavy_users_thresholds(spark, logs):
    txns, _ = logs
    rows = txns.where(F.col("user_id").isNotNull())
    n = rows.count()
    exact = {r.user_id: r.c for r in rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.user_id: r.est_rows for r in approx.approx_heavy_users(txns).collect()}
    for user, count in exact.items():
        if count > 0.0002 * n:
            assert user in got
        if count < 0.0001 * n:
            assert user not in got
    for user, est in got.items():
        assert abs(est - exact[user]) <= 0.0001 * n


def test_sampled_alerts_reproducible(spark, logs):
    txns, rules = logs
    a = {r.seq for r in reports.sampled_alerts(txns, rules, seed=3).collect()}
    b = {r.seq for r in reports.sampled_alerts(txns, rules, seed=3).collect()}
    total = replay.detect_alerts(txns, rules).count()
    assert a == b
    assert abs(len(a) - 0.01 * total) <= 5 * math.sqrt(total * 0.01 * 0.99)


def test_merge_current_rules_in_any_split_and_order(spark, logs):
    _, rules = logs
    whole = {r.card_type: tuple(r) for r in merge_current_rules(None, rules).collect()}
    halves = rules.randomSplit([0.5, 0.5], seed=5)
    for first, second in [(halves[0], halves[1]), (halves[1], halves[0])]:
        merged = merge_current_rules(merge_current_rules(None, first), second)
        assert {r.card_type: tuple(r) for r in merged.collect()} == whole


def test_incremental_intervals_add_up_to_full_replay(spark, logs, tmp_path):
    txns, rules = logs
    full = {r.seq: r.agg_value for r in replay.detect_alerts(txns, rules, now_s=1).collect()}
    lo, hi = txns.agg(F.min("seq"), F.max("seq")).first()
    mid = (lo + hi) // 2
    table = str(tmp_path / "alerts")
    incremental.append_alerts_between(spark, txns, rules, lo, mid, table, now_s=1)
    incremental.append_alerts_between(spark, txns, rules, mid, hi + 1, table, now_s=1)
    got = incremental.append_alerts_between(spark, txns, rules, mid, hi + 1, table, now_s=1)
    rows = got.collect()
    assert len(rows) == len(full)
    assert {r.seq: r.agg_value for r in rows} == full


def test_approx_alerted_users_per_day(spark, sf_small):
    exact = {
        r.day: (r.alerts, r.users)
        for r in jobs.detect_alerts(spark, sf_small)
        .groupBy(F.to_date(F.timestamp_micros("seq")).alias("day"))
        .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("user_id").alias("users"))
        .collect()
    }
    for r in jobs.approx_alerted_users_per_day(spark, sf_small).collect():
        alerts, users = exact[r.day]
        assert r.alerts == alerts
        assert abs(r.users - users) <= 0.05 * users


def test_descending_positions_spread_over_partitions(spark):
    # Made-up values: one large group with repeated values and two small groups.
    rows = [(i, "big", float(i % 37)) for i in range(3000)] + [(5000 + i, f"g{i % 2}", float(i)) for i in range(9)]
    df = spark.createDataFrame(rows, "seq long, card_type string, agg_value double")
    got = {r.seq: r._pos for r in reports.descending_positions(df, "card_type", "agg_value", partitions=16).collect()}
    expected = {}
    for group in {"big", "g0", "g1"}:
        members = sorted((r for r in rows if r[1] == group), key=lambda r: (-r[2], r[0]))
        expected.update({r[0]: i + 1 for i, r in enumerate(members)})
    assert got == expected


def test_descending_positions_when_cuts_are_sampled(spark):
    # Made-up values: enough rows for the cuts between partitions to come from a sample.
    rows = spark.range(1_500_000).select(
        F.col("id").alias("seq"), F.concat(F.lit("g"), F.col("id") % 3).alias("card_type"), (F.xxhash64("id") % 1_000_000).cast("double").alias("agg_value")
    )
    plain = Window.partitionBy("card_type").orderBy(F.col("agg_value").desc(), "seq")
    found = reports.descending_positions(rows, "card_type", "agg_value", partitions=40).withColumn("plain", F.row_number().over(plain))
    assert found.where("_pos <> plain").count() == 0 and found.count() == 1_500_000
