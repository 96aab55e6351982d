"""Payload decoding, rejection reasons and alert encoding.

Every payload below is made up for the test, including the broken ones.
"""

import json
import math
import random
import struct

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vigil.schemas import TOPIC_RECORD_SCHEMA, VERSIONED_TOPIC_RECORD_SCHEMA
from vigil.sources import avro_codec, json_codec

GOOD = '{"id": 1, "user_id": 2, "receiver": 3, "amount": 100.15, "created_at": 5, "card_type": "GREEN"}'

TXN_PAYLOADS = [
    (GOOD, None),
    ('{"card_type":"GREEN","created_at":5,"amount":1,"user_id":2}', None),
    ('{\n  "id": 1,\n  "user_id": 2,\n  "amount": 1.5,\n  "created_at": 5,\n  "card_type": "B",\n  "memo": "x\\u00e9\\n"\n}', None),
    ('{"id": "1", "user_id": 2, "amount": 1, "created_at": 5, "card_type": "G"}', "malformed"),
    ('{"id": 1, "user_id": 2, "amount": "1.5", "created_at": 5, "card_type": "G"}', "malformed"),
    ('{"id": 123456789012345678901234, "user_id": 2, "amount": 1, "created_at": 5, "card_type": "G"}', "malformed"),
    ('{"id": 1, "user_id": 2, "amount": 1, "created_at": 5, "card_type": 7}', "malformed"),
    ('{"id": 1.5, "user_id": 2, "amount": 1, "created_at": 5, "card_type": "G"}', "malformed"),
    ('[{"id": 1, "user_id": 2, "amount": 1, "created_at": 5, "card_type": "G"}]', "malformed"),
    ('{"id": 1, "user_id": 2, "amo', "malformed"),
    ("", "malformed"),
    ("<html><body>502 Bad Gateway</body></html>", "malformed"),
    ('{"id": 1, "amount": 1, "created_at": 5, "card_type": "G"}', "missing_field"),
    ('{"id": 1, "user_id": 2, "amount": null, "created_at": 5, "card_type": "G"}', "missing_field"),
    ('{"id": 1, "user_id": 2, "amount": NaN, "created_at": 5, "card_type": "G"}', "nonfinite_amount"),
    ('{"id": 1, "user_id": 2, "amount": Infinity, "created_at": 5, "card_type": "G"}', "nonfinite_amount"),
]


def _records(spark, payloads, versions=None):
    rows = []
    for i, p in enumerate(payloads):
        value = p if isinstance(p, (bytes, bytearray)) or p is None else p.encode()
        row = (1000 + i, 0, i, None, None, value)
        if versions is not None:
            row = row[:5] + (versions[i],) + row[5:]
        rows.append(row)
    schema = VERSIONED_TOPIC_RECORD_SCHEMA if versions is not None else TOPIC_RECORD_SCHEMA
    return spark.createDataFrame(rows, schema).withColumn("record_ts", F.timestamp_micros("msg_seq"))


def test_decode_txn_json_reasons(spark):
    records = _records(spark, [p for p, _ in TXN_PAYLOADS])
    accepted, rejected = json_codec.decode_txn_json(records)
    got = {r.seq: r.reason for r in rejected.collect()}
    ok = {r.seq for r in accepted.collect()}
    for i, (_, reason) in enumerate(TXN_PAYLOADS):
        seq = 1000 + i
        if reason is None:
            assert seq in ok and seq not in got, i
        else:
            assert got.get(seq) == reason, (i, got.get(seq))
    first = accepted.where("seq = 1000").first()
    assert first.amount == pytest.approx(100.1500015258789, abs=0)
    assert first.card_type == "GREEN"


def test_decode_counts_copies_once(spark):
    records = _records(spark, [GOOD, GOOD])
    doubled = records.unionByName(records.limit(1))
    accepted, _ = json_codec.decode_txn_json(doubled)
    assert accepted.count() == 2


def test_decode_rule_json(spark):
    payloads = [
        '{"type": "SUM", "amount": 750, "duration": 900, "card_type": "A"}',
        '{"amount": 5, "duration": 0, "card_type": "B"}',
        '{"type": null, "amount": 5, "duration": 10, "card_type": "C", "extra": 1}',
        '{"type": "SUM", "amount": 5, "duration": "60", "card_type": "A"}',
        '{"type": "SUM", "amount": 5, "duration": -60, "card_type": "A"}',
        '{"type": "SUM", "duration": 60, "card_type": "A"}',
        '{"type": 3, "amount": 5, "duration": 60, "card_type": "A"}',
        '{"type": "SUM", "amount": 5, "duration": 60',
    ]
    accepted, rejected = json_codec.decode_rule_json(_records(spark, payloads))
    ok = {r.seq: r for r in accepted.collect()}
    assert set(ok) == {1000, 1001, 1002}
    assert ok[1001].type is None and ok[1002].type is None
    reasons = {r.seq: r.reason for r in rejected.collect()}
    assert reasons == {1003: "malformed", 1004: "negative_duration", 1005: "missing_field", 1006: "malformed", 1007: "malformed"}


def _zz(v):
    return avro_codec._zigzag(v)


def _avro_txn(id_, user, receiver, amount, created, card: bytes):
    return _zz(id_) + _zz(user) + _zz(receiver) + struct.pack("<f", amount) + _zz(created) + _zz(len(card)) + card


def test_read_txn_avro(spark):
    good = _avro_txn(-7, 2**40, 3, 1.25, 1_700_000_000, "CARTE_été".encode())
    payloads = [good, good[:-3], good + b"\x00", _avro_txn(1, 2, 3, 1.0, 5, b"\xff\xfe"), _avro_txn(1, 2, 3, float("nan"), 5, b"A")]
    accepted, rejected = avro_codec.read_txn_avro(_records(spark, payloads))
    (row,) = accepted.collect()
    assert (row.id, row.user_id, row.amount, row.created_at, row.card_type) == (-7, 2**40, 1.25, 1_700_000_000, "CARTE_été")
    assert {r.seq: r.reason for r in rejected.collect()} == {
        1001: "truncated",
        1002: "trailing_bytes",
        1003: "invalid_utf8",
        1004: "nonfinite_amount",
    }


def test_read_rule_avro_versions(spark):
    v2 = _zz(3) + b"SUM" + struct.pack("<f", 750.0) + _zz(900) + _zz(1) + b"A"
    v1 = struct.pack("<f", 5.0) + _zz(60) + _zz(1) + b"B"
    negative = struct.pack("<f", 5.0) + _zz(-60) + _zz(1) + b"B"
    accepted, rejected = avro_codec.read_rule_avro(_records(spark, [v2, v1, negative, v1], versions=[2, 1, 1, 3]))
    rows = {r.seq: r for r in accepted.collect()}
    assert rows[1000].type == "SUM" and rows[1000].duration == 900
    assert rows[1001].type == "AVG" and rows[1001].card_type == "B"
    assert {r.seq: r.reason for r in rejected.collect()} == {1002: "negative_duration", 1003: "unknown_writer_version"}


def _alerts(spark):
    return spark.createDataFrame(
        [
            (1, 10, 2**40, "GREEN", None, 1e7, 5.0, 'Rule violated! "q" é\U0001f642', 1_700_000_000),
            (2, 11, 3, "tab\there", "MAX", 1.0, 0.5, "m", 5),
        ],
        "seq long, id long, user_id long, card_type string, window_type string, agg_value double, rule_amount double, message string, alerted_at long",
    )


def test_encode_alert_json_round_trip(spark):
    rows = {r.seq: json.loads(r.payload) for r in json_codec.encode_alert_json(_alerts(spark)).collect()}
    assert rows[1] == {"user_id": 2**40, "card_type": "GREEN", "window_type": None, "message": 'Rule violated! "q" é\U0001f642', "alerted_at": 1_700_000_000}
    assert list(rows[2]) == ["user_id", "card_type", "window_type", "message", "alerted_at"]


def _read_long(data, pos):
    shift = result = 0
    while True:
        b = data[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return (result >> 1) ^ -(result & 1), pos
        shift += 7


def _read_str(data, pos):
    n, pos = _read_long(data, pos)
    return data[pos : pos + n].decode(), pos + n


def test_write_alert_avro_round_trip(spark):
    for r in avro_codec.write_alert_avro(_alerts(spark)).collect():
        data = bytes(r.payload)
        user, pos = _read_long(data, 0)
        card, pos = _read_str(data, pos)
        branch, pos = _read_long(data, pos)
        window = None
        if branch == 1:
            window, pos = _read_str(data, pos)
        message, pos = _read_str(data, pos)
        at, pos = _read_long(data, pos)
        assert pos == len(data)
        if r.seq == 1:
            assert (user, card, window, at) == (2**40, "GREEN", None, 1_700_000_000)
            assert message.endswith("\U0001f642")
        else:
            assert (user, card, window, message, at) == (3, "tab\there", "MAX", "m", 5)


@pytest.mark.parametrize(
    "value,text",
    [(100.1500015258789, "100.1500015258789"), (1e7, "10000000.0"), (1.5e16, "1.5e+16"), (1.5e-5, "1.5e-05"),
     (0.00015, "0.00015"), (750.0, "750.0"), (0.0, "0.0"), (-2.5, "-2.5")],
)
def test_number_text_matches_python(spark, value, text):
    from vigil.functions.scalars import number_text

    got = spark.range(1).select(number_text(F.lit(value)).alias("t")).first().t
    assert got == text == repr(value)
    assert float(got) == value or (math.isnan(value) and math.isnan(float(got)))


def _plain_txn(data):
    """One record read field by field."""
    try:
        if data is None:
            raise avro_codec.AvroError("truncated")
        r = avro_codec._Reader(data)
        fields = {"id": r.long(), "user_id": r.long(), "receiver": r.long(), "amount": r.float(), "created_at": r.long(), "card_type": r.string()}
        r.finish()
        if not math.isfinite(fields["amount"]):
            raise avro_codec.AvroError("nonfinite_amount")
        return {**fields, "reason": None}
    except avro_codec.AvroError as error:
        return {**dict.fromkeys(["id", "user_id", "receiver", "amount", "created_at", "card_type"]), "reason": error.reason}


def test_columns_decode_like_single_records():
    pick, records = random.Random(9), [None, b""]
    for k in range(4000):
        numbers = [pick.choice([0, -1, pick.getrandbits(40), -(1 << 63), (1 << 63) - 1]) for _ in range(4)]
        amount = struct.pack("<f", pick.choice([1.5, -2.0, math.inf, math.nan]) if k % 9 == 0 else 3.25)
        text = pick.choice(["GOLD", "", "日本 é"]).encode()
        record = b"".join(map(avro_codec._zigzag, numbers[:3])) + amount + avro_codec._zigzag(numbers[3]) + avro_codec._zigzag(len(text)) + text
        if k % 4 == 0:  # deliberately corrupted
            record = bytearray(record)
            record[pick.randrange(len(record))] = pick.randrange(0x80)
            record = bytes(record[: pick.randint(0, len(record) + 5)]) + b"x" * pick.choice([0, 0, 2])
        records.append(record)
    for part in (records, records[:1], []):
        assert avro_codec.decode_txn_columns(pa.array(part, pa.binary())).to_pylist() == [_plain_txn(data) for data in part]
    assert avro_codec.decode_txn_columns(pa.array(records, pa.binary())[7:50]).to_pylist() == [_plain_txn(data) for data in records[7:50]]


def test_alerts_are_written_as_json_lines_and_avro_files(spark, tmp_path):
    rows = [(1, 7, "GOLD", "SUM", 'say "hi"\n é', 5), (2, 8, "GOLD", None, "", 6)]
    alerts = spark.createDataFrame(rows, "seq long, user_id long, card_type string, window_type string, message string, alerted_at long")
    json_codec.write_alert_lines(alerts, str(tmp_path / "lines"))
    avro_codec.write_alert_files(alerts, str(tmp_path / "avro"))
    expected = sorted(row[1:] for row in rows)
    assert sorted(tuple(json.loads(line.value).values()) for line in spark.read.text(str(tmp_path / "lines")).collect()) == expected
    assert sorted(map(tuple, avro_codec.read_alert_files(spark, str(tmp_path / "avro")).collect())) == expected
