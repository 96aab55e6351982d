"""Avro binary payloads: one record per message, no container header.

Transactions are decoded column by column: all records of an Arrow batch advance one field
at a time. Rules (a small table) and alerts go through small pandas UDFs.  They follow
the Avro binary encoding: zig-zag variable-length longs and ints, 4-byte
little-endian floats, and strings as a length followed by UTF-8 bytes.
"""

from __future__ import annotations

import json
import math
import struct

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import (
    BinaryType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from vigil.schemas import ALERT_RECORD_COLUMNS
from vigil.sources.json_codec import accepted_only, dedupe_records, with_reason

# Rule type a version-1 record (written without a type) reads as.
DEFAULT_RULE_TYPE = "AVG"

# Spark's own Avro files, by class: the short name needs a package that not every session has.
AVRO_FILES = "org.apache.spark.sql.avro.AvroFileFormat"
# The alert record; only the window type may be missing.
ALERT_AVRO = {
    "type": "record",
    "name": "Alert",
    "fields": [
        {"name": "user_id", "type": "long"},
        {"name": "card_type", "type": "string"},
        {"name": "window_type", "type": ["null", "string"]},
        {"name": "message", "type": "string"},
        {"name": "alerted_at", "type": "long"},
    ],
}

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


class AvroError(ValueError):
    """A payload that does not decode under the writer schema."""

    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


class _Reader:
    def __init__(self, data: bytes):
        self.data = data
        self.pos = 0

    def long(self) -> int:
        shift = 0
        result = 0
        while True:
            if self.pos >= len(self.data):
                raise AvroError("truncated")
            byte = self.data[self.pos]
            self.pos += 1
            result |= (byte & 0x7F) << shift
            if not byte & 0x80:
                break
            shift += 7
            if shift > 63:
                raise AvroError("malformed")
        if result >> 64:
            raise AvroError("malformed")
        return (result >> 1) ^ -(result & 1)

    def int(self) -> int:
        value = self.long()
        if value < INT_MIN or value > INT_MAX:
            raise AvroError("malformed")
        return value

    def float(self) -> float:
        if self.pos + 4 > len(self.data):
            raise AvroError("truncated")
        (value,) = struct.unpack_from("<f", self.data, self.pos)
        self.pos += 4
        return value

    def string(self) -> str:
        size = self.long()
        if size < 0:
            raise AvroError("malformed")
        if self.pos + size > len(self.data):
            raise AvroError("truncated")
        raw = self.data[self.pos : self.pos + size]
        self.pos += size
        try:
            return raw.decode("utf-8")
        except UnicodeDecodeError as exc:
            raise AvroError("invalid_utf8") from exc

    def finish(self) -> None:
        if self.pos != len(self.data):
            raise AvroError("trailing_bytes")


class _Columns:
    """Reads the same field of many records at once; ``reason`` holds each record's first fault."""

    def __init__(self, values: pa.Array):
        values = values.cast(pa.large_binary())
        _, offsets, data = values.buffers()
        ends = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1] if len(values) else np.zeros(1, np.int64)
        # A few bytes more, so that a record cut short can be read past its end.
        self.data = np.concatenate([np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), np.zeros(4, np.uint8)])
        self.at, self.end = ends[:-1].copy(), ends[1:]
        self.reason = np.full(len(values), None, object)
        self.fail(values.is_null().to_numpy(zero_copy_only=False), "truncated")

    def fail(self, where: np.ndarray, reason: str) -> None:
        self.reason[where & np.equal(self.reason, None)] = reason

    def long(self) -> np.ndarray:
        """Seven bits a byte, lowest first; the sign is the lowest bit."""
        value, going = np.zeros(len(self.at), np.uint64), np.ones(len(self.at), bool)
        for k in range(10):
            cut = going & (self.at >= self.end)
            self.fail(cut, "truncated")
            going = going & ~cut
            byte = np.where(going, self.data[np.minimum(self.at, len(self.data) - 1)], 0).astype(np.uint64)
            if k == 9:
                self.fail(byte > 1, "malformed")
            value |= (byte & np.uint64(0x7F)) << np.uint64(7 * k)
            self.at = self.at + going
            going = going & (byte >= 0x80)
            if not going.any():
                break
        return (value >> np.uint64(1)).astype(np.int64) ^ -(value & np.uint64(1)).astype(np.int64)

    def float(self) -> np.ndarray:
        self.fail(self.end - self.at < 4, "truncated")
        at = np.minimum(self.at, len(self.data) - 4)
        self.at = self.at + 4
        return self.data[at[:, None] + np.arange(4)].view("<f4").ravel()

    def string(self) -> pa.Array:
        size = self.long()
        self.fail(size < 0, "malformed")
        self.fail(size > self.end - self.at, "truncated")
        size = np.where(np.equal(self.reason, None), size, 0)
        ends = np.cumsum(size)
        inside = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.at - (ends - size), size)
        offsets = pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64))
        raw = pa.Array.from_buffers(pa.large_binary(), len(size), [None, offsets, pa.py_buffer(self.data[inside])])
        self.at = self.at + size
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            texts = [_text(value) for value in raw.to_pylist()]
            self.fail(np.array([text is None for text in texts]), "invalid_utf8")
            return pa.array(texts, pa.string())

    def finish(self) -> None:
        self.fail(self.at != self.end, "trailing_bytes")


def _text(raw: bytes) -> str | None:
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return None


def decode_txn_columns(values: pa.Array) -> pa.Array:
    """Fields of Avro transaction records, or the reason each is rejected."""
    r = _Columns(values)
    fields = {"id": r.long(), "user_id": r.long(), "receiver": r.long(), "amount": r.float(), "created_at": r.long(), "card_type": r.string()}
    r.finish()
    r.fail(~np.isfinite(fields["amount"]), "nonfinite_amount")
    rejected = pa.array(~np.equal(r.reason, None))
    columns = [pc.if_else(rejected, None, column if isinstance(column, pa.Array) else pa.array(column)) for column in fields.values()]
    return pa.StructArray.from_arrays([*columns, pa.array(r.reason, pa.string())], names=[*fields, "reason"])


def decode_rule_record(data: bytes | None, writer_version: int | None) -> dict:
    """Fields of one Avro rule record under its writer version, or the rejection reason."""
    out = {"type": None, "amount": None, "duration": None, "card_type": None, "reason": None}
    try:
        if writer_version not in (1, 2):
            raise AvroError("unknown_writer_version")
        if data is None:
            raise AvroError("truncated")
        r = _Reader(bytes(data))
        rule_type = r.string() if writer_version == 2 else DEFAULT_RULE_TYPE
        rec = {"type": rule_type, "amount": r.float(), "duration": r.int(), "card_type": r.string()}
        r.finish()
        if not math.isfinite(rec["amount"]):
            raise AvroError("nonfinite_amount")
        if rec["duration"] < 0:
            raise AvroError("negative_duration")
        out.update(rec)
    except AvroError as exc:
        out["reason"] = exc.reason
    return out


def _zigzag(value: int) -> bytes:
    n = (value << 1) ^ (value >> 63)
    n &= (1 << 64) - 1
    out = bytearray()
    while True:
        byte = n & 0x7F
        n >>= 7
        if n:
            out.append(byte | 0x80)
        else:
            out.append(byte)
            return bytes(out)


def _string(text: str) -> bytes:
    raw = text.encode("utf-8")
    return _zigzag(len(raw)) + raw


def encode_alert_record(user_id: int, card_type: str, window_type: str | None, message: str, alerted_at: int) -> bytes:
    """One alert as an Avro binary record with its five published fields; only window_type may be null."""
    window = b"\x00" if window_type is None else b"\x02" + _string(window_type)
    return _zigzag(int(user_id)) + _string(card_type) + window + _string(message) + _zigzag(int(alerted_at))


# Result types as schema objects: the UDFs are defined when the module is
# imported, including in Python workers that have no session to parse DDL.
TXN_DECODED = StructType(
    [
        StructField("id", LongType()),
        StructField("user_id", LongType()),
        StructField("receiver", LongType()),
        StructField("amount", FloatType()),
        StructField("created_at", LongType()),
        StructField("card_type", StringType()),
        StructField("reason", StringType()),
    ]
)
RULE_DECODED = StructType(
    [
        StructField("type", StringType()),
        StructField("amount", FloatType()),
        StructField("duration", IntegerType()),
        StructField("card_type", StringType()),
        StructField("reason", StringType()),
    ]
)


@F.arrow_udf(TXN_DECODED)
def _decode_txn_udf(values: pa.Array) -> pa.Array:
    return decode_txn_columns(values)


@pandas_udf(RULE_DECODED)
def _decode_rule_udf(values: pd.Series, versions: pd.Series) -> pd.DataFrame:
    rows = [decode_rule_record(v, None if pd.isna(w) else int(w)) for v, w in zip(values, versions)]
    return pd.DataFrame(rows)


@pandas_udf(BinaryType())
def _encode_alert_udf(user_id: pd.Series, card_type: pd.Series, window_type: pd.Series, message: pd.Series, alerted_at: pd.Series) -> pd.Series:
    return pd.Series(
        [
            encode_alert_record(u, c, None if w is None or (isinstance(w, float) and math.isnan(w)) else w, m, a)
            for u, c, w, m, a in zip(user_id, card_type, window_type, message, alerted_at)
        ]
    )


def read_txn_avro(records: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed transactions and rejected records from Avro transaction records."""
    source = dedupe_records(records) if dedupe else records
    decoded = with_reason(source.withColumn("_rec", _decode_txn_udf(F.col("value"))), F.col("_rec.reason"))
    position = [] if dedupe else ["topic_partition", "topic_offset"]
    accepted = accepted_only(decoded).select(
        F.col("msg_seq").alias("seq"),
        *[F.col(f"_rec.{c}").alias(c) for c in ["id", "user_id", "receiver", "amount", "created_at", "card_type"]],
        *position,
    )
    rejected = decoded.where(F.col("reason").isNotNull()).select(
        F.col("msg_seq").alias("seq"), "topic_partition", "topic_offset", "value", "reason"
    )
    return accepted, rejected


def read_rule_avro(records: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed rule changes and rejected records from versioned Avro rule records."""
    source = dedupe_records(records) if dedupe else records
    decoded = with_reason(source.withColumn("_rec", _decode_rule_udf(F.col("value"), F.col("writer_version"))), F.col("_rec.reason"))
    position = [] if dedupe else ["topic_partition", "topic_offset"]
    accepted = accepted_only(decoded).select(
        F.col("msg_seq").alias("seq"),
        *[F.col(f"_rec.{c}").alias(c) for c in ["type", "amount", "duration", "card_type"]],
        *position,
    )
    rejected = decoded.where(F.col("reason").isNotNull()).select(
        F.col("msg_seq").alias("seq"), "topic_partition", "topic_offset", "value", "reason"
    )
    return accepted, rejected


def write_alert_avro(alerts: DataFrame) -> DataFrame:
    """seq and the Avro binary record of each alert."""
    payload = _encode_alert_udf(
        F.col("user_id"), F.col("card_type"), F.col("window_type"), F.col("message"), F.col("alerted_at")
    )
    return alerts.select("seq", payload.alias("payload"))


def write_alert_files(alerts: DataFrame, path: str) -> None:
    """Write the alerts to a folder of Avro files under ``ALERT_AVRO``."""
    alerts.select(*ALERT_RECORD_COLUMNS).write.mode("overwrite").format(AVRO_FILES).option("avroSchema", json.dumps(ALERT_AVRO)).save(path)


def read_alert_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FILES).option("avroSchema", json.dumps(ALERT_AVRO)).load(path)
