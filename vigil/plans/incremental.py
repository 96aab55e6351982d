"""Daily (or any interval) incremental scoring with idempotent appends.

Only transactions arriving in ``[from_seq, to_seq)`` are scored, but their
windows see all earlier admitted history of the key.  History is read by
event time: no window of the interval reaches below the smallest
``created_at - duration`` among the interval's scored rows, and Parquet
statistics prune the rest of the log by that bound and by ``seq < to_seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.scalars import window_start
from vigil.operators.admission import scored_transactions
from vigil.operators.alerts import alert_rows, threshold_violations
from vigil.plans.replay import scored_window_values
from vigil.schemas import ALERT_COLUMNS, ALERT_SCHEMA


def detect_alerts_between(
    txns: DataFrame, rules: DataFrame, from_seq: int, to_seq: int, now_s: int | None = None
) -> DataFrame:
    """The replay's alerts whose transaction arrived in ``[from_seq, to_seq)``."""
    if not from_seq < to_seq:
        raise ValueError("from_seq must be below to_seq")
    in_range = (F.col("seq") >= F.lit(from_seq)) & (F.col("seq") < F.lit(to_seq))
    probes = scored_transactions(txns.where(in_range), rules)
    reach = probes.agg(F.min(window_start(F.col("created_at"), F.col("duration"))).alias("lo")).collect()[0]["lo"]
    if reach is None:
        return probes.sparkSession.createDataFrame([], ALERT_SCHEMA)
    history = txns.where((F.col("seq") < F.lit(to_seq)) & (F.col("created_at") >= F.lit(int(reach))))
    values = scored_window_values(history, rules, seq_range=(from_seq, to_seq))
    return alert_rows(threshold_violations(values), now_s=now_s).select(*ALERT_COLUMNS)


def append_alerts_between(
    spark: SparkSession,
    txns: DataFrame,
    rules: DataFrame,
    from_seq: int,
    to_seq: int,
    table_path: str,
    now_s: int | None = None,
) -> DataFrame:
    """Score one interval and append its alerts to the table keyed by seq.

    The interval's alerts are one folder of the table (``interval=<from>_<to>``), which a re-run
    replaces even if it finds none; consecutive intervals add up to the full replay.
    """
    alerts = detect_alerts_between(txns, rules, from_seq, to_seq, now_s=now_s)
    alerts.write.mode("overwrite").parquet(f"{table_path}/interval={from_seq}_{to_seq}")
    return read_alert_table(spark, table_path)


def read_alert_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The alerts appended so far, one row per alerting transaction."""
    return spark.read.schema(ALERT_SCHEMA).parquet(table_path).select(*ALERT_COLUMNS)
