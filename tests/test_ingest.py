"""Topic exports decoded into tables and replayed, on payloads made up for the test."""

import datetime
import json

import pytest

from vigil.plans import ingest
from vigil.schemas import TOPIC_RECORD_SCHEMA

T0 = 1_740_000_000


def _txn(number, amount, second, card="GOLD"):
    return {"id": number, "user_id": 7, "receiver": 9, "amount": amount, "created_at": T0 + second, "card_type": card}


TXNS = [
    json.dumps(_txn(1, 30.0, 0)),
    json.dumps(_txn(2, 80.5, 5)),
    "{broken",
    json.dumps({**_txn(3, 1.0, 6), "user_id": None}),
    json.dumps(_txn(4, 500.0, 7, "UNRULED")),
    json.dumps(_txn(5, 10.0, 100)),
]
RULES = [
    json.dumps({"type": "SUM", "amount": 100.0, "duration": 60, "card_type": "GOLD"}),
    "[]",
]


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    stamp = datetime.datetime(2025, 2, 19)
    for name, values, first in (("txns", TXNS, 1_000_000), ("rules", RULES, 0)):
        rows = [(T0 * 1_000_000 + first + i * 1_000, 0, i, stamp, None, value.encode()) for i, value in enumerate(values)]
        # The export holds one record twice.
        spark.createDataFrame([*rows, rows[0]], TOPIC_RECORD_SCHEMA).write.parquet(str(folder / name))
    return folder


def test_transactions_become_a_table_and_rejects_are_kept(spark, exports, tmp_path):
    for _ in range(2):  # a re-run replaces both outputs
        table = ingest.ingest_txn_messages(spark, str(exports / "txns"), str(tmp_path / "table"), str(tmp_path / "rejects"))
    assert table.columns == ["seq", "id", "user_id", "receiver", "amount", "created_at", "card_type"]
    assert sorted((r.id, r.amount, r.card_type) for r in table.collect()) == [
        (1, 30.0, "GOLD"), (2, 80.5, "GOLD"), (4, 500.0, "UNRULED"), (5, 10.0, "GOLD"),
    ]
    rejects = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert sorted((r.reason, bytes(r.value).decode()) for r in rejects) == [("malformed", TXNS[2]), ("missing_field", TXNS[3])]


def test_rules_become_a_table_and_rejects_are_kept(spark, exports, tmp_path):
    table = ingest.ingest_rule_messages(spark, str(exports / "rules"), str(tmp_path / "table"), str(tmp_path / "rejects"))
    assert [(r.type, r.amount, r.duration, r.card_type) for r in table.collect()] == [("SUM", 100.0, 60, "GOLD")]
    assert [bytes(r.value).decode() for r in spark.read.parquet(str(tmp_path / "rejects")).collect()] == ["[]"]


def test_archive_replay_alerts_on_the_exports(spark, exports, tmp_path):
    alerts = ingest.replay_topic_archive(
        spark, str(exports / "txns"), str(exports / "rules"), str(tmp_path / "alerts"), str(tmp_path / "rejects"), now_s=T0
    )
    assert [(r.id, r.agg_value, r.alerted_at) for r in alerts.collect()] == [(2, 110.5, T0)]
    topics = sorted(r.topic for r in spark.read.parquet(str(tmp_path / "rejects")).collect())
    assert topics == ["rules", "transactions", "transactions"]
