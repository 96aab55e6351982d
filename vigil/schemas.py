"""Fixed schemas of the records the jobs read and write.

Inputs are always read with these schemas; nothing is inferred.
"""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Stored transaction log: seq is the arrival time in epoch microseconds and
# totally orders arrivals; created_at is event time in epoch seconds.
TXN_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("id", LongType()),
        StructField("user_id", LongType()),
        StructField("receiver", LongType()),
        StructField("amount", FloatType()),
        StructField("created_at", LongType()),
        StructField("card_type", StringType()),
    ]
)

# Stored rule change log: a later valid rule replaces an earlier one of the
# same card type.
RULE_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("type", StringType()),
        StructField("amount", FloatType()),
        StructField("duration", IntegerType()),
        StructField("card_type", StringType()),
    ]
)

# Rule log in which rules are also withdrawn or expire (expires_at in epoch seconds).
RULE_LIFECYCLE_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("action", StringType()),
        StructField("type", StringType()),
        StructField("amount", FloatType()),
        StructField("duration", IntegerType()),
        StructField("card_type", StringType()),
        StructField("expires_at", LongType()),
    ]
)

# Transaction topic as the brokers keep it: without keys and without a common arrival time.
BROKER_RECORD_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("topic_partition", IntegerType()),
        StructField("topic_offset", LongType()),
        StructField("record_ts", TimestampType()),
        StructField("value", BinaryType()),
    ]
)

# JSON payload of a transaction record (values as the producer sends them).
TXN_PAYLOAD_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("user_id", LongType()),
        StructField("receiver", LongType()),
        StructField("amount", FloatType()),
        StructField("created_at", LongType()),
        StructField("card_type", StringType()),
    ]
)

# JSON payload of a rule record.
RULE_PAYLOAD_SCHEMA = StructType(
    [
        StructField("type", StringType()),
        StructField("amount", FloatType()),
        StructField("duration", IntegerType()),
        StructField("card_type", StringType()),
    ]
)

# Raw topic record as exported or read from a broker.
TOPIC_RECORD_SCHEMA = StructType(
    [
        StructField("msg_seq", LongType()),
        StructField("topic_partition", IntegerType()),
        StructField("topic_offset", LongType()),
        StructField("record_ts", TimestampType()),
        StructField("msg_key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)

# Rule topic records written by versioned Avro producers.
VERSIONED_TOPIC_RECORD_SCHEMA = StructType(
    TOPIC_RECORD_SCHEMA.fields[:5]
    + [StructField("writer_version", IntegerType()), TOPIC_RECORD_SCHEMA.fields[5]]
)

# Alert rows before encoding: the five published fields plus the values a
# reviewer needs to audit the decision.
ALERT_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("id", LongType()),
        StructField("user_id", LongType()),
        StructField("card_type", StringType()),
        StructField("window_type", StringType()),
        StructField("agg_value", DoubleType()),
        StructField("rule_amount", DoubleType()),
        StructField("message", StringType()),
        StructField("alerted_at", LongType()),
    ]
)

ALERT_COLUMNS = [f.name for f in ALERT_SCHEMA.fields]
TXN_COLUMNS = [f.name for f in TXN_SCHEMA.fields]
RULE_COLUMNS = [f.name for f in RULE_SCHEMA.fields]

# Published alert record (what the alert topic carries).
ALERT_RECORD_COLUMNS = ["user_id", "card_type", "window_type", "message", "alerted_at"]

REJECT_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("reason", StringType()),
    ]
)

__all__ = [
    "ALERT_COLUMNS",
    "ALERT_RECORD_COLUMNS",
    "ALERT_SCHEMA",
    "REJECT_SCHEMA",
    "RULE_COLUMNS",
    "RULE_PAYLOAD_SCHEMA",
    "RULE_SCHEMA",
    "TOPIC_RECORD_SCHEMA",
    "TXN_COLUMNS",
    "TXN_PAYLOAD_SCHEMA",
    "TXN_SCHEMA",
    "VERSIONED_TOPIC_RECORD_SCHEMA",
]
