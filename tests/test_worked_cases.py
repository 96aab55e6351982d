"""Worked scenarios through the batch replay (both retention modes) and the stream."""

import glob
import json
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from tests.worked_cases import CASES, expected, parse
from vigil.plans.replay import detect_alerts, scored_window_values
from vigil.schemas import RULE_SCHEMA, TOPIC_RECORD_SCHEMA, TXN_SCHEMA
from vigil.streaming import job


def _frames(spark, rules, txns):
    return (
        spark.createDataFrame([tuple(t[c] for c in TXN_SCHEMA.names) for t in txns], TXN_SCHEMA),
        spark.createDataFrame([tuple(r[c] for c in RULE_SCHEMA.names) for r in rules], RULE_SCHEMA),
    )


def _check(values_by_seq, alerts_by_seq, txns, want):
    for t, (value, alert) in zip(txns, want):
        got = values_by_seq.get(t["seq"])
        if value is None:
            assert got is None
        else:
            assert got == pytest.approx(value, rel=0, abs=1e-12), (t, got, value)
            assert (t["seq"] in alerts_by_seq) == alert


def _all_cases(evict_mode: bool):
    """Every scenario in one input: card types carry the scenario name, arrivals follow each other."""
    all_rules, all_txns, wants = [], [], []
    for n, case in enumerate(sorted(CASES)):
        text, full, evict = CASES[case]
        rules, txns = parse(case, text, offset=100 * n, suffix="_" + case)
        all_rules += rules
        all_txns += txns
        wants += expected(evict if evict_mode and evict else full)
    return all_rules, all_txns, wants


@pytest.mark.parametrize("retention", ["full", "evict"])
def test_worked_cases_batch(spark, retention):
    rules, txns, want = _all_cases(retention == "evict")
    txn_df, rule_df = _frames(spark, rules, txns)
    values = {r.seq: r.agg_value for r in scored_window_values(txn_df, rule_df, retention=retention).collect()}
    alerts = {r.seq for r in detect_alerts(txn_df, rule_df, retention=retention, now_s=7).collect()}
    _check(values, alerts, txns, want)


def test_g01_alert_record(spark):
    rules, txns = parse("G01", CASES["G01"][0])
    txn_df, rule_df = _frames(spark, rules, txns)
    (row,) = detect_alerts(txn_df, rule_df, now_s=1726156090).collect()
    assert row.message == "Rule violated! 100.1500015258789 is greater than limit 100.1500015258789"
    assert row.window_type == "MAX"
    assert row.alerted_at == 1726156090


def _records(rows, payload_keys):
    """Topic records (made up for the test) carrying JSON payloads of ``rows``."""
    out = []
    for row in rows:
        body = {k: row[k] for k in payload_keys}
        # Offsets rise with arrival, also from one file to the next.
        out.append((row["seq"], 0, row["seq"], None, None, json.dumps(body).encode()))
    return out


def _publish(spark, records, folder, name, stamp):
    staging = folder + "_staging_" + name
    spark.createDataFrame(records, TOPIC_RECORD_SCHEMA).withColumn(
        "record_ts", F.timestamp_micros("msg_seq")
    ).coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"{name}.parquet")
    shutil.move(glob.glob(os.path.join(staging, "part-*.parquet"))[0], target)
    os.utime(target, (stamp, stamp))


def test_worked_cases_stream_equals_evict(spark, tmp_path):
    all_rules, all_txns, wants = _all_cases(True)
    root = str(tmp_path / "job")
    txn_dir, rule_dir = str(tmp_path / "txn"), str(tmp_path / "rule")
    now = time.time() - 100
    # Two micro-batches cut at the same arrival time on both topics.
    cut = all_txns[len(all_txns) // 2]["seq"]
    for i, part in enumerate([lambda s: s < cut, lambda s: s >= cut]):
        _publish(spark, _records([t for t in all_txns if part(t["seq"])], ["id", "user_id", "receiver", "amount", "created_at", "card_type"]), txn_dir, f"{i:03d}", now + i)
        _publish(spark, _records([r for r in all_rules if part(r["seq"])], ["type", "amount", "duration", "card_type"]), rule_dir, f"{i:03d}", now + i)
    queries = job.start_alert_job(spark, txn_dir, rule_dir, root, available_now=True, console=False, keep_scored=True, shards=4)
    for q in queries:
        q.awaitTermination()
    paths = job.AlertJobPaths(root)
    values = {r.seq: r.agg_value for r in job.latest_results(spark, paths.scored).collect()}
    alerts = {r.seq for r in job.latest_results(spark, paths.alerts).collect()}
    _check(values, alerts, all_txns, wants)
