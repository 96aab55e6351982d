"""Replay over records without a common clock, against plain loops."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from vigil.operators.arrival import with_arrival_positions
from vigil.operators.rules import broker_versions
from vigil.plans import jobs
from vigil.sources.json_codec import decode_rule_json, decode_txn_json
from vigil.sources.tables import read_broker_export, read_topic_export, table_path


def test_positions_are_gapless_and_follow_the_order(spark):
    pick = random.Random(3)
    rows = [(pick.randint(0, 40), pick.randint(0, 5), k) for k in range(5_000)]
    table = spark.createDataFrame(rows, "a int, b int, c int").repartition(7)
    found = sorted((r.seq, (r.a, r.b, r.c)) for r in with_arrival_positions(table, ["a", "b", "c"]).collect())
    assert [position for position, _ in found] == list(range(len(rows)))
    assert [row for _, row in found] == sorted(rows)
    assert with_arrival_positions(table.where("false"), ["a", "b", "c"]).count() == 0


def test_the_newest_rule_so_far_applies_even_if_broker_times_run_backwards(spark):
    rules = [(1, 10, 5.0), (2, 30, 6.0), (3, 20, 7.0), (4, 40, 8.0), (5, 40, 9.0)]  # seq, broker second, limit
    stamp = lambda second: datetime.datetime(2025, 3, 1, 0, 0, second)
    table = spark.createDataFrame(
        [(seq, "SUM", limit, 60, "C", stamp(second)) for seq, second, limit in rules],
        "seq long, type string, amount float, duration int, card_type string, record_ts timestamp",
    )
    versions = broker_versions(table).collect()
    for now in range(9, 45):
        known = [(seq, limit) for seq, second, limit in rules if second <= now]
        applied = [v.amount for v in versions if v.valid_from <= stamp(now) and (v.valid_to is None or stamp(now) < v.valid_to)]
        assert applied == ([max(known)[1]] if known else [])


def test_replay_of_a_broker_export(spark, sf_tiny):
    records = read_broker_export(spark, table_path(sf_tiny, "txn_broker_export")).withColumn("msg_seq", F.col("record_id"))
    txns = decode_txn_json(records, dedupe=False, keep=["record_ts"])[0].collect()
    rules = decode_rule_json(read_topic_export(spark, table_path(sf_tiny, "rule_messages")), keep=["record_ts"])[0].collect()
    history, wanted = {}, {}
    for t in sorted(txns, key=lambda r: (r.record_ts, r.topic_partition, r.topic_offset, r.seq)):
        known = [r for r in rules if r.card_type == t.card_type and r.record_ts <= t.record_ts]
        if not known:
            continue
        rule = max(known, key=lambda r: r.seq)
        rows = history.setdefault((t.user_id, t.card_type), [])
        rows.append(t)
        amounts = [h.amount for h in rows if t.created_at - rule.duration <= h.created_at <= t.created_at]
        value = {"SUM": sum(amounts), "MAX": max(0.0, *amounts)}.get(rule.type, sum(amounts) / len(amounts))
        if value >= rule.amount:
            wanted[t.seq] = (t.id, t.user_id, t.card_type, rule.type, pytest.approx(value), rule.amount)
    found = {r.record_id: tuple(r)[1:] for r in jobs.replay_broker_export(spark, sf_tiny).collect()}
    assert found == wanted and wanted
