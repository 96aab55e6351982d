"""Money that an account receives and pays on at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.scalars import amount_fraction, amount_whole, floor_div, is_finite, widen

LATEST = (1 << 63) - 1


def pass_through_payments(txns: DataFrame, span: int = 3_600) -> DataFrame:
    """Payments whose receiver pays at least as much out again within ``span`` seconds of event time.

    Event time is cut into buckets as long as the span. What an account pays on lies at the
    end of the payment's bucket and at the start of the next, so running totals from
    both sides of each bucket answer all payments without pairing any. A busy
    account is spread over its buckets.
    """
    width = span + 1  # both ends count
    payments = txns.where(
        F.col("user_id").isNotNull() & F.col("created_at").isNotNull() & is_finite(F.col("amount")) & (F.col("amount") > 0)
        & (F.col("receiver").isNull() | (F.col("receiver") != F.col("user_id")))
    )
    bucket = floor_div(F.col("created_at"), width)
    paid = payments.select(F.col("user_id").alias("account"), bucket.alias("bucket"), F.col("created_at").alias("at"), "amount")
    end = F.least(F.col("created_at"), F.lit(LATEST - span)) + F.lit(span)
    asks = F.explode(F.array(
        F.struct(bucket.alias("bucket"), F.col("created_at").alias("at"), F.lit(True).alias("tail")),
        F.struct((bucket + 1).alias("bucket"), end.alias("at"), F.lit(False).alias("tail")),
    ))
    asked = payments.where(F.col("receiver").isNotNull()).select(
        F.col("receiver").alias("account"), "seq", F.col("user_id").alias("payer"), widen(F.col("amount")).alias("amount_in"), asks.alias("ask")
    ).select("*", "ask.*").drop("ask")
    totals = {"n": F.count("amount"), "whole": F.sum(amount_whole(F.col("amount"))), "fraction": F.sum(amount_fraction(F.col("amount")))}
    # At equal times, amounts go before the payments that ask for them.
    sides = {
        side: Window.partitionBy("account", "bucket").orderBy(order, F.col("seq").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for side, order in (("tail", F.col("at").desc()), ("head", F.col("at")))
    }
    found = (
        paid.unionByName(asked, allowMissingColumns=True)
        .withColumns({f"{side}_{name}": total.over(window) for side, window in sides.items() for name, total in totals.items()})
        .where(F.col("seq").isNotNull())
        .select("seq", "payer", "account", "amount_in", *[F.when(F.col("tail"), F.col(f"tail_{c}")).otherwise(F.col(f"head_{c}")).alias(c) for c in totals])
        .where("n > 0")
    )
    return (
        found.groupBy("seq", "payer", "account", "amount_in")
        .agg(F.sum("n").alias("payments_on"), (F.sum("whole") + F.sum("fraction")).alias("paid_on"))
        .where("paid_on >= amount_in")
    )
