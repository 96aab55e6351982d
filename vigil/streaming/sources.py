"""Topic records as unbounded streams: from a broker or from a folder of record files.

Both give the topic record columns (msg_seq, topic_partition, topic_offset,
record_ts, msg_key, value, and writer_version for versioned producers).
Positions live in the query's checkpoint, so a restarted query resumes
where it stopped; with no checkpoint the transaction topic starts at the
latest position and the rule topic at the earliest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.schemas import TOPIC_RECORD_SCHEMA, VERSIONED_TOPIC_RECORD_SCHEMA

TXN_STARTING_OFFSETS = "latest"
RULE_STARTING_OFFSETS = "earliest"


def topic_stream(
    spark: SparkSession,
    location: str,
    fmt: str = "files",
    topic: str | None = None,
    starting_offsets: str = TXN_STARTING_OFFSETS,
    versioned: bool = False,
    max_files_per_trigger: int | None = None,
    kafka_options: dict | None = None,
) -> DataFrame:
    """Raw records of one topic as a streaming DataFrame.

    ``fmt="kafka"``: ``location`` lists the bootstrap servers and ``topic`` the
    topic; msg_seq is the broker's record time in microseconds, and writer
    versions come from a ``writer_version`` header.  ``fmt="files"``:
    ``location`` is a folder receiving Parquet files of topic records; a file
    is read once, in arrival order, beginning with those already there
    (``starting_offsets`` is for brokers).
    """
    if fmt == "files":
        schema = VERSIONED_TOPIC_RECORD_SCHEMA if versioned else TOPIC_RECORD_SCHEMA
        reader = spark.readStream.schema(schema).format("parquet")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.load(location)
    if fmt == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", location)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("includeHeaders", "true")
        )
        for key, value in (kafka_options or {}).items():
            reader = reader.option(key, value)
        raw = reader.load()
        cols = [
            F.unix_micros(F.col("timestamp")).alias("msg_seq"),
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("topic_offset"),
            F.col("timestamp").alias("record_ts"),
            F.col("key").alias("msg_key"),
        ]
        if versioned:
            version = F.filter(F.col("headers"), lambda h: h["key"] == F.lit("writer_version"))
            cols.append(F.element_at(version, 1)["value"].cast("string").cast("int").alias("writer_version"))
        return raw.select(*cols, F.col("value"))
    raise ValueError(f"unknown topic format {fmt!r}")
