"""Window, eviction and running-total operators against brute force on random inputs.

The inputs are made up for the test: a few accounts and card types with
late, future-dated, same-second and re-delivered rows, refunds, and rule
changes that widen, narrow and retype the windows.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.models import retained_model, stream_alerts_model, window_rows_model
from vigil.operators.admission import scored_transactions, valid_transactions
from vigil.operators.eviction import history_eviction
from vigil.operators.ranges import trailing_count_sum
from vigil.operators.windows import running_max
from vigil.plans.replay import scored_window_values
from vigil.schemas import RULE_SCHEMA, TXN_SCHEMA

SEEDS = [1, 2, 3]


def _f32(x):
    return float(np.float32(x))


def make_inputs(seed: int, n: int = 160):
    rng = random.Random(seed)
    cards = [f"C{seed}A", f"C{seed}B", f"C{seed}c"]
    users = [seed * 100 + u for u in range(3)]
    base = 1_000_000 + seed * 100_000
    rules, txns = [], []
    clock = base * 1_000_000
    for card in cards[:2]:
        clock += 1_000
        rules.append({"seq": clock, "type": rng.choice(["SUM", "MAX", "AVG"]), "amount": _f32(rng.choice([50, 100.15, 0.3])),
                      "duration": rng.choice([0, 10, 60, 300]), "card_type": card})
    for i in range(n):
        clock += rng.choice([1, 200_000, 900_000, 3_000_000, 40_000_000])
        if rng.random() < 0.06:
            card = rng.choice(cards[:2])
            rules.append({"seq": clock, "type": rng.choice(["SUM", "MAX", "AVG", "sum", None, "MEDIAN"]),
                          "amount": _f32(rng.choice([20, 50, 100.15, 150])), "duration": rng.choice([0, 10, 60, 300, 3000]),
                          "card_type": card})
            clock += 1
        second = clock // 1_000_000
        lag = rng.choice([0, 0, 0, 1, 2, 30, 200, 5000, -50])
        created = second - lag
        if txns and rng.random() < 0.1:
            prev = rng.choice(txns[-5:])
            row = {**prev, "seq": clock}
        else:
            row = {"seq": clock, "id": i, "user_id": rng.choice(users), "receiver": 0,
                   "amount": _f32(rng.choice([rng.randint(-500, 30000) / 100, 0.0, 0.1, 0.2])),
                   "created_at": created, "card_type": rng.choice(cards)}
        txns.append(row)
    return txns, rules


def _frames(spark, txns, rules):
    return (
        spark.createDataFrame([tuple(t[c] for c in TXN_SCHEMA.names) for t in txns], TXN_SCHEMA),
        spark.createDataFrame([tuple(r[c] for c in RULE_SCHEMA.names) for r in rules], RULE_SCHEMA),
    )


@pytest.fixture(scope="module")
def inputs(spark):
    all_txns, all_rules = [], []
    for seed in SEEDS:
        t, r = make_inputs(seed)
        all_txns += t
        all_rules += r
    # Invalid rule changes never apply.
    all_rules.append({"seq": all_rules[-1]["seq"] + 7, "type": "SUM", "amount": None, "duration": 10, "card_type": all_rules[0]["card_type"]})
    all_rules.append({"seq": all_rules[-1]["seq"] + 9, "type": "SUM", "amount": 1.0, "duration": -5, "card_type": all_rules[0]["card_type"]})
    txn_df, rule_df = _frames(spark, all_txns, all_rules)
    valid_rules = [r for r in all_rules if r["amount"] is not None and r["duration"] >= 0]
    return all_txns, valid_rules, txn_df, rule_df


def _median_free(rules):
    return [r for r in rules if r["type"] != "MEDIAN"] + [{**r, "type": "AVG"} for r in rules if r["type"] == "MEDIAN"]


@pytest.mark.parametrize("method", ["pairs", "ranges", "auto"])
@pytest.mark.parametrize("retention", ["full", "evict"])
def test_window_values_equal_brute_force(spark, inputs, retention, method):
    txns, rules, txn_df, rule_df = inputs
    values = scored_window_values(txn_df, rule_df, retention=retention, method=method, hot_bucket_rows=3)
    got = {r.seq: r.agg_value for r in values.collect()}
    # MEDIAN is not registered by default, so it means the mean.
    want = stream_alerts_model(txns, _median_free(rules), hold_back=False, evict=retention == "evict")
    assert set(got) == set(want)
    bad = [(s, got[s], want[s][0]) for s in want if got[s] != want[s][0]]
    assert not bad, bad[:5]


@pytest.mark.parametrize("hot_bucket_rows", [3, 10**9])
def test_fixed_windows_equal_brute_force(spark, inputs, hot_bucket_rows):
    txns, _, txn_df, _ = inputs
    lengths = {"a": 10, "b": 60, "c": 5000}
    got = {r.seq: r for r in trailing_count_sum(valid_transactions(txn_df), lengths, hot_bucket_rows=hot_bucket_rows).collect()}
    for tag, length in lengths.items():
        want = window_rows_model(txns, length)
        assert set(got) == set(want)
        for seq, (n, total) in want.items():
            assert getattr(got[seq], f"n_{tag}") == n
            assert getattr(got[seq], f"sum_{tag}") == total


def test_history_eviction_equals_brute_force(spark, inputs):
    txns, rules, txn_df, rule_df = inputs
    got = {r.seq for r in history_eviction(scored_transactions(txn_df, rule_df)).collect()}
    assert got == retained_model(txns, rules)


def test_running_max_split_by_hour_equals_plain(spark, inputs):
    _, _, txn_df, _ = inputs
    valid = valid_transactions(txn_df)
    small = {r.seq: r.m for r in running_max(valid, F.col("created_at"), "m", chunk_us=2_000_000).collect()}
    plain = {r.seq: r.m for r in running_max(valid, F.col("created_at"), "m", chunk_us=10**15).collect()}
    assert small == plain
    back = {r.seq: r.m for r in running_max(valid, F.col("created_at"), "m", forward=False, inclusive=True, chunk_us=2_000_000).collect()}
    back_plain = {r.seq: r.m for r in running_max(valid, F.col("created_at"), "m", forward=False, inclusive=True, chunk_us=10**15).collect()}
    assert back == back_plain


def test_busy_key_after_a_future_dated_row_equals_brute_force(spark):
    """One future-dated row puts every later row of the key out of order."""
    rng = random.Random(5)
    rows = [
        (1_700_000_000_000_000 + i * 100_000, i, 1, 0, _f32(rng.randint(1, 9999) / 100), 1_700_000_000 + i // 10, "GOLD")
        for i in range(4000)
    ]
    rows[3] = (*rows[3][:5], rows[3][5] + 5_000, "GOLD")
    rules = spark.createDataFrame([(1, "MAX", 10.0, 200, "GOLD")], RULE_SCHEMA)
    values = scored_window_values(spark.createDataFrame(rows, TXN_SCHEMA), rules)
    got = {r.seq: r for r in values.collect()}
    for seq, _, _, _, _, at, _ in rows:
        window = [(r[4], r[5]) for r in rows if r[0] <= seq and at - 200 <= r[5] <= at]
        found = got[seq]
        assert (found.window_rows, found.window_max, found.window_min, found.window_first) == (
            len(window), max(window)[0], min(window)[0], min(w[1] for w in window)
        )
