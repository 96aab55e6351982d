"""The streaming monitoring job and its companion streams.

``start_alert_job`` is the deployed job: both topics in, rule changes applied
live, keyed history in checkpointed state, alerts out.  Every sink write is
keyed by the micro-batch id and replaces what an earlier attempt of the same
micro-batch wrote, so a batch replayed after a failure never leaves two
copies in a folder sink; a broker sink gets at-least-once delivery.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.functions.scalars import alert_message, arrival_day, processing_clock
from vigil.operators.admission import scored_transactions
from vigil.operators.eviction import open_history
from vigil.operators.rules import valid_rules
from vigil.plans.ingest import latest_version, upsert_current_rules
from vigil.schemas import ALERT_COLUMNS
from vigil.sources import avro_codec, json_codec
from vigil.streaming.keyed import DEFAULT_SHARDS, score_stream, step_input
from vigil.streaming.sources import RULE_STARTING_OFFSETS, TXN_STARTING_OFFSETS, topic_stream

# Processing-time interval between micro-batches (and checkpoints).
CHECKPOINT_INTERVAL = "2 seconds"
# What names a record of a topic.
RECORD = ["topic_partition", "topic_offset"]
# Alerts the console preview shows per micro-batch.
PREVIEW_ROWS = 20


@dataclass
class StoredLogs:
    """Typed logs from which a job without a checkpoint fills its history and rules.

    Rows that arrived before ``live_from`` (epoch microseconds) are taken from
    here, all others from the topics.
    """

    txns: DataFrame
    rules: DataFrame
    live_from: int


def decode_records(records: DataFrame, kind: str, codec: str) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rows of a transaction or rule record stream.

    Streams keep each record's position, by which later steps know copies;
    that needs one number for each partition instead of every record's key.
    """
    if codec == "json":
        decoder = json_codec.decode_txn_json if kind == "txn" else json_codec.decode_rule_json
    elif codec == "avro":
        decoder = avro_codec.read_txn_avro if kind == "txn" else avro_codec.read_rule_avro
    else:
        raise ValueError(f"unknown codec {codec!r}")
    return decoder(records, dedupe=False)


def scored_stream(
    txn_records: DataFrame,
    rule_records: DataFrame | None = None,
    codec: str = "json",
    shards: int = DEFAULT_SHARDS,
    fixed_rules: DataFrame | None = None,
    stored: tuple[DataFrame, DataFrame] | None = None,
    live_from: int = 0,
) -> DataFrame:
    """Every scored transaction of the stream with its rule, aggregate and alert flag.

    ``stored`` is the history that accounts start with, and the rules before
    the live ones. Only records that arrived at ``live_from`` or later are taken
    from the topics, and only those transactions are returned.

    The transaction stream carries a zero-delay watermark on record time; it
    only tracks progress (the rule stream has none, so a quiet rule topic never
    holds it back) and never drops late rows.
    """
    txns, _ = decode_records(txn_records.withWatermark("record_ts", "0 seconds"), "txn", codec)
    rules = None
    if rule_records is not None:
        rules, _ = decode_records(rule_records, "rule", codec)
    if stored is None:
        return score_stream(step_input(txns, rules, shards=shards, fixed_rules=fixed_rules), fixed=fixed_rules is not None)
    live = F.col("seq") >= F.lit(live_from)
    rules = stored[1] if rules is None else rules.where(live).unionByName(stored[1])
    step = step_input(txns.where(live), rules, shards=shards, fixed_rules=fixed_rules, history=stored[0])
    return score_stream(step, fixed=fixed_rules is not None)


def _stored_streams(
    spark: SparkSession, stored: StoredLogs, folder: str, checkpoint: str, fixed_rules: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Open history and rules of the stored logs as streams that the first micro-batch reads whole.

    Of the transactions, only those that a later one can still count are
    loaded, so a group receives no more rows than its state holds. They are written to the job's own folder before its first start. A
    restarted job finds them there, and its checkpoint knows that they were read.
    """
    # Stored rows take positions that no topic has: copies of a position count once.
    position = {"topic_partition": F.lit(-1), "topic_offset": F.col("seq")}
    before = F.col("seq") < F.lit(stored.live_from)
    txns = stored.txns.where(before)
    scored = scored_transactions(txns, stored.rules) if fixed_rules is None else scored_transactions(txns, fixed_rules, "current")
    logs = {"txns": open_history(scored), "rules": valid_rules(stored.rules).where(before).withColumns(position)}
    streams = []
    first_start = not _has_checkpoint(spark, checkpoint)
    for name, rows in logs.items():
        if first_start:
            rows.write.mode("overwrite").parquet(f"{folder}/{name}")
        streams.append(spark.readStream.schema(rows.schema).parquet(f"{folder}/{name}"))
    return streams[0], streams[1]


def alerts_of(scored: DataFrame) -> DataFrame:
    """Alert rows of a scored stream; alerted_at is the micro-batch's processing time.

    If a late delivery changes a transaction's result, its alert comes again or, where it
    no longer alerts, once more as ``withdrawn``. ``latest_results`` reads what holds.
    """
    return scored.where("alert OR was_alert").select(
        "seq",
        "id",
        "user_id",
        "card_type",
        "window_type",
        "agg_value",
        "rule_amount",
        alert_message(F.col("agg_value"), F.col("rule_amount")).alias("message"),
        processing_clock().alias("alerted_at"),
        (~F.col("alert")).alias("withdrawn"),
        "was_alert",
        *RECORD,
    )


def _write_batch(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


@dataclass
class AlertFanout:
    """``foreachBatch`` writer: each micro-batch's alerts go to every sink once.

    The scored micro-batch is computed once (persisted), and its few alerts
    are gathered into one partition for each core; from them the alerts
    are written to the alert table (rows before encoding), to the alert
    folder or topic as encoded payloads, and shown on the console (at most
    ``preview_rows``).  Optional outputs: all scored rows, per-sink record
    counts, and per (card type, arrival day, account) alert partials from
    which running counts are read. A message that has gone out cannot be
    recalled: withdrawn alerts are marked in the alert table and taken off the counts.
    """

    alerts_path: str
    sink_path: str | None = None
    counts_path: str | None = None
    codec: str = "json"
    preview_rows: int = PREVIEW_ROWS
    console: bool = True
    kafka: dict | None = None
    scored_path: str | None = None
    daily_path: str | None = None

    def __call__(self, scored: DataFrame, batch_id: int) -> None:
        scored.persist()
        try:
            if self.scored_path is not None:
                _write_batch(scored, f"{self.scored_path}/batch={batch_id}")
            found = alerts_of(scored).persist()
            n = found.where("NOT withdrawn").count()
            files = scored.sparkSession.sparkContext.defaultParallelism
            changes = found.coalesce(files)
            alerts = changes.where("NOT withdrawn").select(*ALERT_COLUMNS)
            _write_batch(changes.drop("was_alert"), f"{self.alerts_path}/batch={batch_id}")
            counts = [("table", n)]
            if self.kafka is not None:
                encode = json_codec.encode_alert_json if self.codec == "json" else avro_codec.write_alert_avro
                (
                    encode(alerts).select(F.col("payload").alias("value")).write.format("kafka")
                    .option("kafka.bootstrap.servers", self.kafka["bootstrap"])
                    .option("topic", self.kafka["topic"])
                    .save()
                )
                counts.append(("topic", n))
            if self.sink_path is not None:
                write = json_codec.write_alert_lines if self.codec == "json" else avro_codec.write_alert_files
                write(alerts, f"{self.sink_path}/batch={batch_id}")
                counts.append(("folder", n))
            if self.daily_path is not None:
                more = (~F.col("withdrawn")).cast("long") - F.col("was_alert").cast("long")
                by_account = changes.repartition(files, "card_type", "user_id").groupBy("card_type", arrival_day(F.col("seq")).alias("day"), "user_id")
                by_account.agg(F.sum(more).alias("alerts")).write.mode("overwrite").parquet(f"{self.daily_path}/batch={batch_id}")
            shown = min(n, self.preview_rows) if self.console else 0
            if shown:
                alerts.show(self.preview_rows, truncate=False)
            counts.append(("console", shown))
            if self.counts_path is not None:
                scored.sparkSession.createDataFrame(counts, "sink string, alerts long").write.mode(
                    "overwrite"
                ).parquet(f"{self.counts_path}/batch={batch_id}")
            found.unpersist()
        finally:
            scored.unpersist()


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=CHECKPOINT_INTERVAL)


@dataclass
class AlertJobPaths:
    """Where the job keeps its checkpoints and writes its outputs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint/alerts"

    @property
    def reject_checkpoint(self) -> str:
        return f"{self.root}/checkpoint/rejects"

    @property
    def start(self) -> str:
        return f"{self.root}/start_positions"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def sink(self) -> str:
        return f"{self.root}/sink"

    @property
    def counts(self) -> str:
        return f"{self.root}/sink_counts"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def scored(self) -> str:
        return f"{self.root}/scored"

    @property
    def stored(self) -> str:
        return f"{self.root}/stored"

    @property
    def daily(self) -> str:
        return f"{self.root}/alert_days"


def _behind_start(records: DataFrame, location: str, positions_path: str) -> DataFrame:
    """The records of a folder topic behind those that it held when this was first called.

    The last offset of each partition at that time is a stored table, so that later calls begin at the same place.
    """
    spark = records.sparkSession
    if latest_version(spark, positions_path, below=1) is None:
        held = spark.read.schema(records.schema).parquet(location).groupBy("topic_partition").agg(F.max("topic_offset").alias("held_offset"))
        held.coalesce(1).write.mode("overwrite").parquet(f"{positions_path}/v=0")
    held = spark.read.schema("topic_partition int, held_offset bigint").parquet(f"{positions_path}/v=0")
    return records.join(held, "topic_partition", "left").where("held_offset IS NULL OR topic_offset > held_offset").select(*records.columns)


def start_alert_job(
    spark: SparkSession,
    txn_location: str,
    rule_location: str | None,
    root: str,
    codec: str = "json",
    fmt: str = "files",
    shards: int = DEFAULT_SHARDS,
    available_now: bool = False,
    fixed_rules: DataFrame | None = None,
    max_files_per_trigger: int | None = 1,
    console: bool = True,
    kafka_sink: dict | None = None,
    txn_topic: str = "fraud.transaction",
    rule_topic: str = "fraud.rule",
    rule_starting_offsets: str = RULE_STARTING_OFFSETS,
    keep_scored: bool = False,
    stored: StoredLogs | None = None,
    from_latest: bool = False,
) -> list[StreamingQuery]:
    """Start the alert query and the reject quarantine query.

    With ``from_latest``, the first start begins both topics behind the records that they
    hold by then; no earlier transaction counts and no earlier rule applies. Restarts, which take the
    same argument, go on from the stored positions.

    With ``stored``, history and rules from before the live records are loaded
    on the first start, so that no window begins empty; restarts take the same argument.

    ``root`` holds checkpoints and folder outputs (see ``AlertJobPaths``).
    Returns both queries; with ``available_now`` they stop once the input
    present at start is processed, and a later call with the same ``root``
    resumes from the checkpoints.
    """
    paths = AlertJobPaths(root)
    versioned = codec == "avro"
    if from_latest:
        rule_starting_offsets = "latest"

    def txn_topic_records() -> DataFrame:
        records = topic_stream(
            spark, txn_location, fmt=fmt, topic=txn_topic, starting_offsets=TXN_STARTING_OFFSETS,
            max_files_per_trigger=max_files_per_trigger,
        )
        return _behind_start(records, txn_location, f"{paths.start}/transactions") if from_latest and fmt == "files" else records

    def rule_topic_records() -> DataFrame:
        records = topic_stream(
            spark, rule_location, fmt=fmt, topic=rule_topic, starting_offsets=rule_starting_offsets,
            versioned=versioned, max_files_per_trigger=max_files_per_trigger,
        )
        return _behind_start(records, rule_location, f"{paths.start}/rules") if from_latest and fmt == "files" else records

    txn_records = txn_topic_records()
    rule_records = rule_topic_records() if rule_location is not None else None
    scored = scored_stream(
        txn_records, rule_records, codec=codec, shards=shards, fixed_rules=fixed_rules,
        stored=_stored_streams(spark, stored, paths.stored, paths.checkpoint, fixed_rules) if stored else None,
        live_from=stored.live_from if stored else 0,
    )
    fanout = AlertFanout(
        paths.alerts,
        paths.sink,
        paths.counts,
        codec=codec,
        console=console,
        kafka=kafka_sink,
        scored_path=paths.scored if keep_scored else None,
        daily_path=paths.daily,
    )
    alerts_query = _trigger(
        scored.writeStream.foreachBatch(fanout).option("checkpointLocation", paths.checkpoint),
        available_now,
    ).start()

    reject_parts = []
    _, txn_rejects = decode_records(txn_topic_records(), "txn", codec)
    reject_parts.append(txn_rejects.withColumn("topic", F.lit("transactions")))
    if rule_location is not None:
        _, rule_rejects = decode_records(rule_topic_records(), "rule", codec)
        reject_parts.append(rule_rejects.withColumn("topic", F.lit("rules")))
    rejects = reject_parts[0]
    for part in reject_parts[1:]:
        rejects = rejects.unionByName(part)

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        # The rejects are read twice; decoding all records to find them again would cost far more.
        batch.persist()
        try:
            unseen = unseen_records(batch, batch_id, f"{paths.reject_checkpoint}_positions", ("topic",))
            unseen.write.mode("overwrite").parquet(f"{paths.rejects}/batch={batch_id}")
        finally:
            batch.unpersist()

    reject_query = _trigger(
        rejects.writeStream.foreachBatch(quarantine).option("checkpointLocation", paths.reject_checkpoint), available_now
    ).start()
    return [alerts_query, reject_query]


def read_batches(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Everything a batch-keyed folder sink holds (without the batch column)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.text(path) if fmt == "text" else reader.parquet(path)
    return df.drop("batch")


def latest_results(spark: SparkSession, path: str) -> DataFrame:
    """The last result of each transaction in a folder of alerts or scored rows, without withdrawn alerts."""
    rows = spark.read.parquet(path)
    columns = [c for c in rows.columns if c not in ("batch", "withdrawn", "was_alert", *RECORD)]
    last = rows.groupBy(*RECORD).agg(F.max_by(F.struct(*[c for c in rows.columns if c != "batch"]), "batch").alias("last")).select("last.*")
    return (last.where("NOT withdrawn") if "withdrawn" in rows.columns else last).select(*columns)


def watermark_of(query: StreamingQuery) -> str | None:
    """The query's current event-time watermark (ISO text) from its last progress."""
    progress = query.lastProgress
    if not progress:
        return None
    return (progress.get("eventTime") or {}).get("watermark")


# Companion streams ---------------------------------------------------------


def unseen_records(batch: DataFrame, batch_id: int, positions_path: str, topics: tuple[str, ...] = ()) -> DataFrame:
    """The records of a micro-batch that no earlier one held, each once.

    A partition delivers its records in the order of their offsets, so whatever lies at or below
    the last offset seen is a copy. The last offsets are a table with one row for each
    partition, written anew as version ``v=<batch id>``; a replayed micro-batch reads the version before its own.
    ``topics`` names further columns that tell partitions apart.
    """
    spark, partition = batch.sparkSession, [*topics, "topic_partition"]
    last = batch.select(*partition, F.col("topic_offset").alias("last_offset"))
    batch = batch.dropDuplicates([*partition, "topic_offset"])
    previous = latest_version(spark, positions_path, below=batch_id)
    if previous is not None:
        seen = spark.read.schema(last.schema).parquet(f"{positions_path}/v={previous}")
        last = last.unionByName(seen)
        batch = batch.join(seen, partition, "left").where("last_offset IS NULL OR topic_offset > last_offset").drop("last_offset")
    last.groupBy(*partition).agg(F.max("last_offset").alias("last_offset")).coalesce(1).write.mode("overwrite").parquet(f"{positions_path}/v={batch_id}")
    return batch


def start_current_rules_stream(
    spark: SparkSession, rule_location: str, table_path: str, checkpoint: str,
    codec: str = "json", fmt: str = "files", available_now: bool = False, topic: str | None = None,
) -> StreamingQuery:
    """Keep the current rule table up to date from the rule topic.

    Each micro-batch's accepted changes are merged into the table as version
    ``v=<batch id>``; replaying a batch rewrites that version from the one
    before it, so the table ends the same after restarts.
    """
    records = topic_stream(spark, rule_location, fmt=fmt, topic=topic, starting_offsets=RULE_STARTING_OFFSETS, versioned=codec == "avro")

    def merge(batch: DataFrame, batch_id: int) -> None:
        rules, _ = decode_records(batch, "rule", codec)  # a copy replaces a rule by itself
        upsert_current_rules(spark, rules, table_path, version=batch_id)

    return _trigger(records.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), available_now).start()


def start_reject_counts_stream(
    spark: SparkSession, txn_location: str, table_path: str, checkpoint: str,
    fmt: str = "files", available_now: bool = False, max_files_per_trigger: int | None = 1, topic: str | None = None,
) -> StreamingQuery:
    """Count rejected transaction payloads by reason as the topic streams in.

    Each micro-batch's counts are written under ``batch=<id>``; the running
    totals are their sum (``read_batches`` + ``groupBy``).
    """
    records = topic_stream(spark, txn_location, fmt=fmt, topic=topic, max_files_per_trigger=max_files_per_trigger)

    def count(batch: DataFrame, batch_id: int) -> None:
        _, rejects = decode_records(unseen_records(batch, batch_id, f"{checkpoint}_positions"), "txn", "json")
        rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("records")).write.mode("overwrite").parquet(
            f"{table_path}/batch={batch_id}"
        )

    return _trigger(records.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint), available_now).start()


def start_txn_ingest_stream(
    spark: SparkSession, txn_location: str, table_path: str, rejects_path: str, checkpoint: str,
    fmt: str = "files", available_now: bool = False, max_files_per_trigger: int | None = 1, topic: str | None = None,
) -> StreamingQuery:
    """Continuously decode the transaction topic into the typed transaction table.

    Accepted rows land in ``table_path`` partitioned by micro-batch and
    arrival day, rejects with raw value and reason in ``rejects_path``.  A
    micro-batch replayed after a restart overwrites its own partition, so each
    record appears exactly once.
    """
    records = topic_stream(spark, txn_location, fmt=fmt, topic=topic, max_files_per_trigger=max_files_per_trigger)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        accepted, rejects = decode_records(unseen_records(batch, batch_id, f"{checkpoint}_positions"), "txn", "json")
        accepted.drop("topic_partition", "topic_offset").withColumn("arrival_day", arrival_day(F.col("seq"))).write.mode(
            "overwrite"
        ).partitionBy("arrival_day").parquet(f"{table_path}/batch={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{rejects_path}/batch={batch_id}")

    return _trigger(records.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint), available_now).start()


def _has_checkpoint(spark: SparkSession, checkpoint: str) -> bool:
    try:
        spark.read.text(f"{checkpoint}/metadata")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def _skip_present_files(records: DataFrame, checkpoint: str) -> None:
    """Mark the files that a folder topic already holds as read, in one micro-batch that reads none of them."""
    _trigger(records.writeStream.foreachBatch(lambda batch, batch_id: None).option("checkpointLocation", checkpoint), True).start().awaitTermination()


def start_record_capture_stream(
    spark: SparkSession, location: str, table_path: str, checkpoint: str,
    fmt: str = "files", starting_offsets: str = TXN_STARTING_OFFSETS, available_now: bool = False,
    max_files_per_trigger: int | None = 1, topic: str | None = None,
) -> StreamingQuery:
    """Land the raw records of a topic unchanged (one row per record) in a table.

    Without a checkpoint, ``starting_offsets="latest"`` leaves out what the
    topic already holds, on a broker and on a folder alike.
    """
    if fmt == "files" and starting_offsets == "latest" and not _has_checkpoint(spark, checkpoint):
        _skip_present_files(topic_stream(spark, location), checkpoint)
    records = topic_stream(spark, location, fmt=fmt, topic=topic, starting_offsets=starting_offsets, max_files_per_trigger=max_files_per_trigger)

    def land(batch: DataFrame, batch_id: int) -> None:
        unseen_records(batch, batch_id, f"{checkpoint}_positions").write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    return _trigger(records.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint), available_now).start()


def progress_report(queries: list[StreamingQuery]) -> list[dict]:
    """Compact per-micro-batch progress (batch id, input rows, durations) of queries."""
    rows = []
    for q in queries:
        for p in q.recentProgress:
            rows.append(
                {
                    "query": q.name or q.id,
                    "batch_id": p.get("batchId"),
                    "input_rows": p.get("numInputRows"),
                    "trigger_ms": (p.get("durationMs") or {}).get("triggerExecution"),
                    "add_batch_ms": (p.get("durationMs") or {}).get("addBatch"),
                    "progress": json.dumps(p.get("eventTime") or {}),
                }
            )
    return rows
