"""Which stored transactions can be scored, and why the others cannot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.scalars import is_finite
from vigil.operators.rules import attach_fixed_rule, attach_rule_asof

# Columns the window operators need from a scored transaction (the payee is
# carried, never scored, so it is not read).
SCORED_COLUMNS = [
    "seq",
    "id",
    "user_id",
    "amount",
    "created_at",
    "card_type",
    "rule_seq",
    "rule_type",
    "rule_amount",
    "duration",
]


def is_valid_txn() -> F.Column:
    """A transaction can enter history only with its key, event time and a finite amount."""
    return (
        F.col("user_id").isNotNull()
        & F.col("card_type").isNotNull()
        & F.col("created_at").isNotNull()
        & is_finite(F.col("amount"))
    )


def valid_transactions(txns: DataFrame) -> DataFrame:
    """Transactions with a key, an event time and a finite amount."""
    return txns.where(is_valid_txn())


def rejected_transactions(txns: DataFrame) -> DataFrame:
    """Stored transactions that cannot be scored, with the first failing reason.

    Missing rules and repeated ids are not rejections.
    """
    reason = (
        F.when(F.col("user_id").isNull(), "null_user_id")
        .when(F.col("card_type").isNull(), "null_card_type")
        .when(F.col("created_at").isNull(), "null_created_at")
        .when(F.col("amount").isNull(), "null_amount")
        .when(~is_finite(F.col("amount")), "nonfinite_amount")
    )
    return txns.select("seq", reason.alias("reason")).where(F.col("reason").isNotNull())


def scored_transactions(
    txns: DataFrame, rules: DataFrame, rule_mode: str = "log", extra_columns: list[str] | None = None
) -> DataFrame:
    """Admitted transactions with their rule attached.

    ``rule_mode="log"`` looks up the rule in force at arrival (as-of on seq);
    ``"current"`` applies the latest valid rule of each card type to all.
    Transactions without a rule are dropped: they are neither scored nor
    stored, so they never count in a later window.
    """
    valid = valid_transactions(txns)
    if rule_mode == "log":
        scored = attach_rule_asof(valid, rules)
    elif rule_mode == "current":
        scored = attach_fixed_rule(valid, rules)
    else:
        raise ValueError(f"unknown rule_mode {rule_mode!r}")
    return scored.select(*SCORED_COLUMNS, *(extra_columns or []))


def ruled_transactions(txns: DataFrame, rules: DataFrame) -> DataFrame:
    """Admitted transactions with their original columns only."""
    return scored_transactions(txns, rules, extra_columns=["receiver"]).select(*txns.columns)
