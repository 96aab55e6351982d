"""Repaired messages, history totals and onward payments; all payloads and payments are made up for the tests."""

import datetime as dt
import json

from tests.compare import rows_of_spark
from vigil.operators.onward import pass_through_payments
from vigil.plans import history_totals, replay, revision
from vigil.schemas import RULE_SCHEMA, TOPIC_RECORD_SCHEMA, TXN_SCHEMA

FIELDS = {"id": 1, "user_id": 7, "receiver": 3, "amount": 60.0, "created_at": 1000, "card_type": "GOLD"}


def topic(spark, payloads):
    stamp = dt.datetime(2025, 3, 1)
    return spark.createDataFrame([(k, 0, k, stamp, None, bytearray(p.encode())) for k, p in payloads.items()], TOPIC_RECORD_SCHEMA)


def test_only_numbers_sent_as_text_are_repaired(spark, tmp_path):
    def payload(**changes):
        return json.dumps({**FIELDS, **changes})

    repairable = {
        10: payload(amount="60"), 11: payload(amount="-6.5e1", user_id="7"), 12: payload(created_at="1001", id="12"),
        13: payload(amount="50", memo='say "amount": "5"'),
    }
    broken = {
        20: payload(amount=" 60"), 21: payload(amount="NaN"), 22: payload(created_at="1000.0"), 23: payload(user_id="99999999999999999999"),
        24: payload(amount="0x10"), 25: payload(amount="60")[:-1], 26: payload(card_type=5, amount="60"), 27: payload(amount="060"), 28: payload(id=""),
    }
    records = topic(spark, {1: payload(), **repairable, **broken})
    paths = str(tmp_path / "repaired"), str(tmp_path / "rejects")
    accepted, repaired = revision.repair_records(records, "txn", *paths)
    assert [r.seq for r in accepted.collect()] == [1]
    assert {r.seq: r.amount for r in repaired.collect()} == {10: 60.0, 11: -65.0, 12: 60.0, 13: 50.0}
    rejects = {r.seq: r for r in spark.read.parquet(paths[1]).collect()}
    assert {k: bytes(r.value).decode() for k, r in rejects.items()} == broken and all(r.reason for r in rejects.values())


def test_repairs_change_the_alerts_that_a_full_replay_changes(spark):
    def txn(seq, user, amount, card="GOLD"):
        return (seq, seq, user, None, amount, 1000 + seq, card)

    txns = spark.createDataFrame([txn(10, 1, 60.0), txn(20, 1, 60.0), txn(30, 2, 200.0), txn(40, 3, 50.0, "BLUE"), txn(50, 3, 5.0, "BLUE")], TXN_SCHEMA)
    more_txns = spark.createDataFrame([txn(15, 1, 50.0), txn(25, 1, -90.0)], TXN_SCHEMA)
    rules = spark.createDataFrame([(1, "SUM", 100.0, 100, "GOLD"), (2, "SUM", 40.0, 100, "BLUE")], RULE_SCHEMA)
    more_rules = spark.createDataFrame([(45, "MAX", 70.0, 100, "BLUE")], RULE_SCHEMA)
    before = {r.seq: r.agg_value for r in replay.detect_alerts(txns, rules, now_s=0).collect()}
    after = {r.seq: r.agg_value for r in replay.detect_alerts(txns.unionByName(more_txns), rules.unionByName(more_rules), now_s=0).collect()}
    found = {r.seq: r for r in revision.repaired_alert_changes(txns, rules, more_txns, more_rules).collect()}
    assert set(found) == set(before) ^ set(after) == {15, 50}
    assert all((seq in before, seq in after) == (r.in_strict, r.in_repaired) for seq, r in found.items())
    assert (found[15].is_repaired, found[15].agg_strict, found[15].agg_repaired) == (True, None, 110.0)
    assert (found[50].is_repaired, found[50].agg_strict, found[50].agg_repaired) == (False, 55.0, 50.0)


def test_history_totals_replace_a_day_that_runs_again(spark, tmp_path):
    day = history_totals.DAY_US
    rules = spark.createDataFrame([(0, "SUM", 1.0, 10, "GOLD")], RULE_SCHEMA)

    def log(*rows):
        return spark.createDataFrame([(seq, 1, 7, None, amount, created, "GOLD") for seq, created, amount in rows], TXN_SCHEMA)

    def totals(*runs):
        path = str(tmp_path / str(len(list(tmp_path.iterdir()))))
        for txns, days in runs:
            history_totals.extend_history_totals(txns, rules, path, days)
        return {r.hour_start: (r.txns, r.total_amount, r.max_amount) for r in history_totals.read_history_totals(spark, path).collect()}

    txns = log((5, 10, 2.0), (day + 1, 20, -3.5), (day + 2, -1, 4.0), (3 * day, 7200, 1.0))
    want = {0: (2, -1.5, 2.0), -3600: (1, 4.0, 4.0), 7200: (1, 1.0, 1.0)}
    assert history_totals.arrival_days(txns) == range(4) and history_totals.arrival_days(log()) == range(0)
    assert totals((txns, range(4))) == totals(*[(txns, range(k, k + 1)) for k in (0, 1, 1, 2, 3, 0)]) == want
    # The second day turns out to have no transactions.
    assert totals((txns, range(4)), (log((5, 10, 2.0)), range(1, 2))) == {0: (1, 2.0, 2.0), 7200: (1, 1.0, 1.0)}


def test_onward_payments_equal_a_plain_loop(spark):
    import random

    rng = random.Random(4)
    ends = [-(2**63), 2**63 - 1]
    rows = [
        (seq, seq, rng.choice([1, 2, 3, None]), rng.choice([1, 2, 3, None]), rng.choice([1.5, 2.0, 30.25, 0.0, -4.0, float("nan"), None]),
         rng.choice([rng.randrange(-60, 60), *ends, None]), "GOLD")
        for seq in range(400)
    ]
    paid = [r for r in rows if r[2] is not None and r[5] is not None and r[4] is not None and r[4] > 0 and r[2] != r[3]]
    want = {}
    for seq, _, payer, account, amount, at, _ in paid:
        onward = [r[4] for r in paid if r[2] == account and at <= r[5] <= at + 10]
        if onward and sum(onward) >= amount:
            want[(seq, payer, account, amount, len(onward), sum(onward))] = 1
    found = pass_through_payments(spark.createDataFrame(rows, TXN_SCHEMA), span=10)
    assert rows_of_spark(found, ["seq", "payer", "account", "amount_in", "payments_on", "paid_on"]) == want
