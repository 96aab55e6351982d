"""Profiles of the transaction log: keys, skew, bursts, disorder and repeats.

Every profile is a grouped aggregation (partial aggregation before the
shuffle) or a bounded top-k; none collects a group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.scalars import amount_fraction, amount_whole, arrival_second, widen
from vigil.operators.admission import valid_transactions
from vigil.operators.rules import first_rules
from vigil.operators.windows import KEY, running_max


def exact_sum(amount: F.Column) -> F.Column:
    """Exactly rounded sum of 32-bit amounts as doubles (order independent)."""
    return F.sum(amount_whole(amount)) + F.sum(amount_fraction(amount))


def ranked_top(df: DataFrame, order: list[F.Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` runs as a distributed top-k (each task keeps its own
    best ``k``), so only ``k`` rows per task ever meet; ranking the final
    ``k`` rows is trivial.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def repeated_transaction_ids(txns: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once, which scoring counts again."""
    content = F.struct("user_id", "receiver", "amount", "created_at", "card_type")
    return (
        txns.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct(content).alias("contents"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .where(F.col("deliveries") > 1)
    )


def key_activity_profile(txns: DataFrame) -> DataFrame:
    """Per (user_id, card_type): rows, exact total, event-time span and densest second."""
    per_second = valid_transactions(txns).groupBy(*KEY, "created_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(amount_whole(F.col("amount"))).alias("w"),
        F.sum(amount_fraction(F.col("amount"))).alias("f"),
    )
    return per_second.groupBy(*KEY).agg(
        F.sum("n").alias("rows"),
        (F.sum("w") + F.sum("f")).alias("total_amount"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
        F.max("n").alias("max_same_second"),
    )


def hot_keys(txns: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest (user_id, card_type) keys and their share of valid rows."""
    valid = valid_transactions(txns)
    counts = valid.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"))
    total = valid.agg(F.count(F.lit(1)).alias("_total"))
    top = ranked_top(counts, [F.col("rows").desc(), F.col("user_id"), F.col("card_type")], k)
    return top.crossJoin(total).select(
        "rank", "user_id", "card_type", "rows", (F.col("rows") / F.col("_total")).alias("share")
    )


def same_second_bursts(txns: DataFrame, min_rows: int = 3) -> DataFrame:
    """Seconds in which one account paid ``min_rows`` or more times on one card type."""
    return (
        valid_transactions(txns)
        .groupBy(*KEY, "created_at")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            exact_sum(F.col("amount")).alias("total_amount"),
            F.max(widen(F.col("amount"))).alias("max_amount"),
            (F.max("seq") - F.min("seq")).alias("span_us"),
        )
        .where(F.col("rows") >= min_rows)
    )


def arrival_disorder_profile(txns: DataFrame) -> DataFrame:
    """Per card type: rows, out-of-order rows, future-dated rows and the largest lag."""
    valid = valid_transactions(txns)
    marked = running_max(valid, F.col("created_at"), "_seen_before")
    arrival = arrival_second(F.col("seq"))
    return marked.groupBy("card_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("created_at") < F.col("_seen_before"), F.lit(1))).alias("out_of_order"),
        F.count(F.when(F.col("created_at") > arrival, F.lit(1))).alias("future"),
        F.max(arrival - F.col("created_at")).alias("max_lag"),
    )


def unruled_card_activity(txns: DataFrame, rules: DataFrame) -> DataFrame:
    """Valid traffic dropped because its exact card type text had no rule at arrival.

    A rule, once valid, is only ever replaced, so traffic is dropped until the card type's first valid rule.
    """
    first = first_rules(rules)
    dropped = valid_transactions(txns).join(first, "card_type", "left").where(
        F.col("first_rule").isNull() | (F.col("seq") < F.col("first_rule"))
    )
    return dropped.groupBy("card_type").agg(
        F.count(F.lit(1)).alias("dropped"),
        F.count_distinct("user_id").alias("users"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def same_second_order(scored: DataFrame) -> DataFrame:
    """Same-key rows sharing a transaction's event second, arrived before and after it.

    Groups are one (key, second), bounded by the per-second rate of one key.
    """
    peers = Window.partitionBy(*KEY, "created_at")
    ordered = peers.orderBy("seq")
    return scored.select(
        "seq",
        (F.row_number().over(ordered) - 1).cast("long").alias("peers_before"),
        (F.count(F.lit(1)).over(peers) - F.row_number().over(ordered)).cast("long").alias("peers_after"),
    )
