"""From window statistics to alert rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.aggregates import AggregateRegistry, default_registry
from vigil.functions.scalars import alert_message, alert_timestamp
from vigil.schemas import ALERT_COLUMNS, ALERT_RECORD_COLUMNS


def with_agg_value(stats: DataFrame, registry: AggregateRegistry | None = None) -> DataFrame:
    """Add ``agg_value``: the aggregate each row's rule selects."""
    registry = registry or default_registry()
    return stats.withColumn("agg_value", registry.selected_value(F.col("rule_type")))


def threshold_violations(scored_values: DataFrame) -> DataFrame:
    """Rows whose aggregate reaches the limit; equality counts as a violation."""
    return scored_values.where(F.col("agg_value") >= F.col("rule_amount"))


def alert_rows(violations: DataFrame, now_s: int | None = None) -> DataFrame:
    """Shape violations into alert rows (published fields plus audit values)."""
    return violations.select(
        "seq",
        "id",
        "user_id",
        "card_type",
        F.col("rule_type").alias("window_type"),
        "agg_value",
        "rule_amount",
        alert_message(F.col("agg_value"), F.col("rule_amount")).alias("message"),
        alert_timestamp(now_s).alias("alerted_at"),
    ).select(*ALERT_COLUMNS)


def alert_records(alerts: DataFrame) -> DataFrame:
    """The five published alert fields, keyed by the alerting transaction's seq."""
    return alerts.select("seq", *ALERT_RECORD_COLUMNS)
