"""Bounded-memory sketches over the transaction log and the alerts.

Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``),
distinct counts HyperLogLog++ (``approx_count_distinct``), heavy accounts frequent-items sketches.  All merge
partial sketches, so memory per task stays fixed however large a group is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.scalars import arrival_day, arrival_second, widen
from vigil.operators.admission import valid_transactions

# Relative rank error 1/accuracy; 1000 keeps quantiles within 0.1% of rank.
QUANTILE_ACCURACY = 1000
# Relative standard deviation of distinct-count estimates (well inside 5%).
DISTINCT_RSD = 0.01


def approx_arrival_lag_quantiles(txns: DataFrame) -> DataFrame:
    """Per card type: row count and approximate p50, p90, p99 of arrival lag (seconds)."""
    lag = (arrival_second(F.col("seq")) - F.col("created_at")).cast("long")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        valid_transactions(txns)
        .groupBy("card_type")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("card_type", "rows", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def approx_amount_quantiles(txns: DataFrame) -> DataFrame:
    """Per card type: row count and approximate p50, p95, p99 of the amount."""
    q = F.percentile_approx(widen(F.col("amount")), [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        valid_transactions(txns)
        .groupBy("card_type")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("card_type", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])])
    )


def approx_distinct_keys_per_card(txns: DataFrame) -> DataFrame:
    """Per card type: row count and estimated distinct accounts."""
    return (
        valid_transactions(txns)
        .groupBy("card_type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("user_id", DISTINCT_RSD).alias("users"),
        )
    )


def approx_alerted_users_per_day(alerts: DataFrame) -> DataFrame:
    """Per arrival day: exact alert count and estimated distinct alerted accounts."""
    return alerts.groupBy(arrival_day(F.col("seq")).alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("users"),
    )


def approx_heavy_users(txns: DataFrame, share: float = 0.0002) -> DataFrame:
    """Accounts holding more than ``share`` of the rows, with their estimated row counts.

    One pass with a frequent-items sketch per task.  It tracks enough accounts
    to overestimate none by more than half of ``share``, so no account above
    the share is missed and none below half of it is reported.
    """
    most = math.ceil(1 / share)
    sketch = F.expr(f"approx_top_k(user_id, {most}, {7 * most})")
    found = txns.where(F.col("user_id").isNotNull()).agg(F.count(F.lit(1)).alias("_n"), sketch.alias("_top"))
    return (
        found.select("_n", F.explode("_top").alias("_heavy"))
        .where(F.col("_heavy.count") > F.col("_n") * F.lit(share))
        .select(F.col("_heavy.item").alias("user_id"), F.col("_heavy.count").alias("est_rows"))
    )
