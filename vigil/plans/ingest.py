"""Batch ingestion of exported topics and maintenance of derived tables.

Every job writes its output as a table and returns a DataFrame reading it
back, so a re-run over the same input replaces the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.scalars import arrival_day
from vigil.operators.admission import SCORED_COLUMNS, valid_transactions
from vigil.operators.alerts import threshold_violations
from vigil.operators.arrival import POSITIONS_PER_CHUNK, with_arrival_positions
from vigil.operators.rules import attach_versions, broker_versions, merge_current_rules
from vigil.plans.replay import detect_alerts, window_values
from vigil.schemas import TXN_SCHEMA
from vigil.sources.json_codec import decode_rule_json, decode_txn_json
from vigil.sources.tables import read_card_rules, read_card_txns, read_topic_export


def ingest_txn_messages(spark: SparkSession, export_path: str, table_path: str, rejects_path: str) -> DataFrame:
    """Decode a transaction topic export into a typed table partitioned by arrival day.

    Rejected records go, with raw value and reason, to ``rejects_path``.  Both
    outputs are overwritten, so a re-run over the same export yields the same
    table.
    """
    accepted, rejected = decode_txn_json(read_topic_export(spark, export_path))
    accepted.withColumn("arrival_day", arrival_day(F.col("seq"))).write.mode("overwrite").partitionBy(
        "arrival_day"
    ).parquet(table_path)
    rejected.write.mode("overwrite").parquet(rejects_path)
    return read_card_txns(spark, table_path).select(*TXN_SCHEMA.fieldNames())


def ingest_rule_messages(spark: SparkSession, export_path: str, table_path: str, rejects_path: str) -> DataFrame:
    """Decode a rule topic export into the typed rule change log, quarantining bad records."""
    accepted, rejected = decode_rule_json(read_topic_export(spark, export_path))
    accepted.write.mode("overwrite").parquet(table_path)
    rejected.write.mode("overwrite").parquet(rejects_path)
    return read_card_rules(spark, table_path)


def upsert_current_rules(spark: SparkSession, changes: DataFrame, table_path: str, version: int) -> DataFrame:
    """Merge rule changes into the current rule table kept at ``table_path``.

    Each merge writes a new version folder ``v=<version>`` from the previous
    one, so replaying the same version rewrites the same result and a reader
    always sees a complete table.
    """
    previous = latest_version(spark, table_path, below=version)
    current = spark.read.parquet(f"{table_path}/v={previous}") if previous is not None else None
    merged = merge_current_rules(current, changes)
    merged.write.mode("overwrite").parquet(f"{table_path}/v={version}")
    return spark.read.parquet(f"{table_path}/v={version}")


def latest_version(spark: SparkSession, table_path: str, below: int) -> int | None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            number = int(name[2:])
            if number < below:
                versions.append(number)
    return max(versions) if versions else None


def replay_topic_archive(
    spark: SparkSession,
    txn_export_path: str,
    rule_export_path: str,
    alerts_path: str,
    rejects_path: str,
    now_s: int | None = None,
) -> DataFrame:
    """Backfill: decode both exported topics and replay the rules over all transactions.

    Rejected payloads of both topics are quarantined with their reason; the
    alerts are written as a table.
    """
    txns, txn_rejects = decode_txn_json(read_topic_export(spark, txn_export_path))
    rules, rule_rejects = decode_rule_json(read_topic_export(spark, rule_export_path))
    txn_rejects.withColumn("topic", F.lit("transactions")).unionByName(
        rule_rejects.withColumn("topic", F.lit("rules"))
    ).write.mode("overwrite").parquet(rejects_path)
    detect_alerts(txns, rules, now_s=now_s).write.mode("overwrite").parquet(alerts_path)
    return spark.read.parquet(alerts_path)


def replay_broker_export(
    records: DataFrame, rule_records: DataFrame, alerts_path: str, rejects_path: str
) -> DataFrame:
    """Replay the rules over a transaction topic whose records have broker times only.

    Transactions arrive by broker time, then partition, offset and record_id.
    Each takes the newest rule whose broker time is not above its own. Rejected
    payloads of both topics are quarantined with their reason (``seq`` is the record_id
    for transactions); the alerts are written as a table keyed by record_id.
    """
    order = ["record_ts", "topic_partition", "topic_offset", "record_id"]
    txns, txn_rejects = decode_txn_json(records.withColumn("msg_seq", F.col("record_id")), dedupe=False, keep=["record_ts", "record_id"])
    rules, rule_rejects = decode_rule_json(rule_records, keep=["record_ts"])
    txn_rejects.withColumn("topic", F.lit("transactions")).unionByName(
        rule_rejects.withColumn("topic", F.lit("rules"))
    ).write.mode("overwrite").parquet(rejects_path)
    placed = with_arrival_positions(txns.drop("seq"), order)
    scored = attach_versions(valid_transactions(placed), broker_versions(rules), at="record_ts").select("record_id", *SCORED_COLUMNS)
    violations = threshold_violations(window_values(scored, chunk=POSITIONS_PER_CHUNK))
    alerts = violations.select("record_id", "id", "user_id", "card_type", F.col("rule_type").alias("window_type"), "agg_value", "rule_amount")
    alerts.write.mode("overwrite").parquet(alerts_path)
    return records.sparkSession.read.schema(alerts.schema).parquet(alerts_path)
