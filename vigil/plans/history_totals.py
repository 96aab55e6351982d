"""Hourly totals of each account's history, kept as a table that grows by arrival day.

Every day of arrival adds its share: a row for each account, card type and event
hour that its transactions touch. Late and future-dated transactions thus change
hours of other days without anything stored being read or rewritten. Readers add
up the shares, which is exact because sums are stored in whole and fractional parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.scalars import amount_fraction, amount_whole, floor_div, widen
from vigil.operators.admission import scored_transactions
from vigil.operators.windows import KEY

HOUR_S = 3_600
DAY_US = 86_400 * 1_000_000
SHARE_SCHEMA = (
    "user_id bigint, card_type string, hour_start bigint, txns bigint, whole double, fraction double, max_amount double, day bigint"
)


def arrival_days(txns: DataFrame) -> range:
    """The days since 1970 (UTC) from the first arrival to the last."""
    first, last = txns.agg(F.min("seq"), F.max("seq")).first()
    return range(0) if first is None else range(first // DAY_US, last // DAY_US + 1)


def extend_history_totals(txns: DataFrame, rules: DataFrame, table_path: str, days: range) -> None:
    """Write the shares of the transactions that arrived on ``days``.

    Only those days' transactions are read. A day that is written again replaces its
    share, also where it has no transactions any more: each share has one row without an account.
    """
    arrived = txns.where((F.col("seq") >= F.lit(days.start * DAY_US)) & (F.col("seq") < F.lit(days.stop * DAY_US)))
    shares = (
        scored_transactions(arrived, rules)
        .groupBy(
            *KEY, F.try_multiply(floor_div(F.col("created_at"), HOUR_S), F.lit(HOUR_S)).alias("hour_start"),
            floor_div(F.col("seq"), DAY_US).alias("day"),
        )
        .agg(
            F.count(F.lit(1)).alias("txns"), F.sum(amount_whole(F.col("amount"))).alias("whole"),
            F.sum(amount_fraction(F.col("amount"))).alias("fraction"), F.max(widen(F.col("amount"))).alias("max_amount"),
        )
    )
    marks = txns.sparkSession.range(days.start, days.stop).select(F.col("id").alias("day"))
    (
        shares.unionByName(marks, allowMissingColumns=True).repartition("day", F.hash(*KEY) % 16)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table_path)
    )


def read_history_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """Transactions, exact sum and largest amount of each account, card type and event hour."""
    shares = spark.read.schema(SHARE_SCHEMA).parquet(table_path).where("user_id IS NOT NULL")
    return shares.groupBy(*KEY, "hour_start").agg(
        F.sum("txns").alias("txns"), (F.sum("whole") + F.sum("fraction")).alias("total_amount"), F.max("max_amount").alias("max_amount")
    )
