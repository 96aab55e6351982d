"""Broken JSON payloads, late deliveries and re-run intervals; all payloads are made up for the tests."""

import datetime as dt
import json

import pytest

from tests.test_stream_history import deliver, group, payment, rule
from vigil.functions.aggregates import default_registry
from vigil.plans.incremental import append_alerts_between
from vigil.plans.replay import scored_window_values
from vigil.schemas import RULE_SCHEMA, TOPIC_RECORD_SCHEMA, TXN_SCHEMA
from vigil.sources import json_codec
from vigil.streaming.job import scored_stream

PAYLOAD = json.dumps({"id": 1, "user_id": 2, "receiver": 3, "amount": 1.5, "created_at": 10, "card_type": "GOLD"})
BROKEN = [PAYLOAD + " trailing", PAYLOAD + PAYLOAD, PAYLOAD + "," + PAYLOAD, PAYLOAD.replace('"', "'"), PAYLOAD.replace("1.5", '"NaN"'), f"[{PAYLOAD}]", ""]


def records(spark, payloads):
    start = dt.datetime(2025, 3, 1)
    rows = [(k, 0, k, start + dt.timedelta(seconds=50 * k), None, bytearray(p.encode())) for k, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def test_only_single_strict_objects_are_decoded(spark):
    good = [PAYLOAD, json.dumps(json.loads(PAYLOAD), indent=2)]
    accepted, rejected = json_codec.decode_txn_json(records(spark, good + BROKEN))
    assert sorted(r.seq for r in accepted.collect()) == [0, 1]
    assert {r.reason for r in rejected.collect()} == {"malformed"}


@pytest.mark.parametrize("codec", ["json", "avro"])
def test_watermark_sees_rejected_records(spark, tmp_path, codec):
    # The Avro decoder accepts none of these texts.
    records(spark, [PAYLOAD, *BROKEN]).coalesce(1).write.parquet(str(tmp_path / "topic"))
    stream = spark.readStream.schema(TOPIC_RECORD_SCHEMA).parquet(str(tmp_path / "topic"))
    rules = spark.createDataFrame([(0, "SUM", 1.0, 100, "GOLD")], "seq long, type string, amount float, duration int, card_type string")
    query = (
        scored_stream(stream, codec=codec, fixed_rules=rules).writeStream.format("memory").queryName(f"watermarked_{codec}")
        .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    # A micro-batch without records may follow, once the watermark has moved.
    latest = [progress["eventTime"]["max"] for progress in query.recentProgress if "max" in progress["eventTime"]]
    assert latest and latest[-1].startswith("2025-03-01T00:05:50")


def test_late_deliveries_use_nothing_that_arrived_after_them():
    scorer, values, second = group(), {}, 1_000_000
    first = [rule(10 * second, "SUM", 5.0, 100), payment(60 * second, 7, 50, 1.0), payment(70 * second, 7, 50, 2.0)]
    late = [rule(5 * second, "SUM", 9.0, 100), payment(65 * second, 7, 50, 4.0), payment(7 * second, 7, 50, 8.0), payment(80 * second, 7, 50, 16.0)]
    for batch, expected in ((first, {60: (1.0, 10), 70: (3.0, 10)}), (late, {60: (9.0, 10), 70: (15.0, 10), 7: (8.0, 5), 65: (13.0, 10), 80: (31.0, 10)})):
        values |= {r.seq // second: (r.agg_value, r.rule_seq // second) for r in deliver(scorer, batch)}
        assert values == expected


def _log(spark, amounts):
    rows = [(k * 1_000_000 + 10_000_000, k, 1, None, float(a), 10 + k, "GOLD") for k, a in enumerate(amounts)]
    return spark.createDataFrame(rows, TXN_SCHEMA)


def _rules(spark, kind, limit):
    return spark.createDataFrame([(1, kind, limit, 1000, "GOLD")], RULE_SCHEMA)


def test_rerun_interval_replaces_its_alerts(spark, tmp_path):
    txns, table = _log(spark, [1, 2, 3, 4]), str(tmp_path / "alerts")
    assert append_alerts_between(spark, txns, _rules(spark, "SUM", 100.0), 0, 5, table).count() == 0
    assert append_alerts_between(spark, txns, _rules(spark, "SUM", 6.0), 5, 10**9, table).count() == 2
    assert append_alerts_between(spark, txns, _rules(spark, "SUM", 100.0), 5, 10**9, table).count() == 0


@pytest.mark.parametrize("hot_bucket_rows", [2, 1000])
def test_registered_minimum_on_busy_and_quiet_keys(spark, hot_bucket_rows):
    from pyspark.sql import functions as F

    registry = default_registry().register("MIN", from_stats=lambda: F.col("window_min"))
    values = scored_window_values(_log(spark, [5, 3, 4, 2, 9]), _rules(spark, "MIN", 1.0), registry=registry, hot_bucket_rows=hot_bucket_rows)
    assert [r.agg_value for r in values.orderBy("seq").collect()] == [5, 3, 3, 2, 2]


def test_each_payload_is_parsed_once(spark):
    records = spark.createDataFrame([], TOPIC_RECORD_SCHEMA)
    for decode in (json_codec.decode_txn_json, json_codec.decode_rule_json):
        for rows in decode(records.repartition(2), dedupe=False):
            plan = rows._jdf.queryExecution().optimizedPlan().toString()
            # The second is only evaluated for payloads with NaN or Infinity.
            assert plan.count("from_json(") == 2 and plan.count("parseJson") == 1
