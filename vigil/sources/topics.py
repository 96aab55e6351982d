"""Topic records: readers for streams and exports, and export health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def message_redelivery_report(records: DataFrame) -> DataFrame:
    """Per partition: export rows, distinct records, doubled rows, re-delivered and empty payloads.

    A record is re-delivered when another record with a smaller msg_seq
    anywhere in the export carries identical value bytes.  Grouping by the
    payload's SHA-256 finds the first delivery of each payload; the group of one
    payload is a partial aggregation, so a payload sent many times costs one
    counter per task.
    """
    per_partition = records.groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("export_rows"),
        F.count_distinct("topic_offset").alias("records"),
    )
    distinct_records = records.dropDuplicates(["topic_partition", "topic_offset"]).select(
        "topic_partition", "msg_seq", F.sha2("value", 256).alias("payload"), (F.coalesce(F.length("value"), F.lit(0)) == 0).alias("is_empty")
    )
    first_seen = (
        distinct_records.where(F.col("payload").isNotNull())
        .groupBy("payload")
        .agg(F.min("msg_seq").alias("_first"))
    )
    marked = distinct_records.join(first_seen, "payload", "left")
    flags = marked.groupBy("topic_partition").agg(
        F.count(F.when(F.col("payload").isNotNull() & (F.col("msg_seq") > F.col("_first")), F.lit(1))).alias("redelivered"),
        F.count(F.when(F.col("is_empty"), F.lit(1))).alias("empty"),
    )
    return per_partition.join(flags, "topic_partition", "left").select(
        "topic_partition",
        "export_rows",
        "records",
        (F.col("export_rows") - F.col("records")).alias("doubled_rows"),
        F.coalesce("redelivered", F.lit(0)).cast("long").alias("redelivered"),
        F.coalesce("empty", F.lit(0)).cast("long").alias("empty"),
    )
