"""Look back at scores that were right at the time: late transactions, repaired messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.scalars import window_start
from vigil.operators.admission import scored_transactions
from vigil.operators.alerts import with_agg_value
from vigil.operators.ranges import trailing_totals
from vigil.operators.windows import KEY, with_band
from vigil.plans.replay import scored_window_values
from vigil.session import materialize
from vigil.sources.json_codec import decode_rule_json, decode_txn_json, unquote_numbers


def late_alert_revision(txns: DataFrame, rules: DataFrame) -> DataFrame:
    """Alerts to add, withdraw or keep once late transactions are in.

    A late row of ``t`` arrived after it, but its event time lies in the window before
    ``t``'s own second. Returns each transaction with late rows that alerts with or without
    them: its aggregate at arrival and with the late rows, under the rule it had at arrival.
    """
    scored = materialize(scored_transactions(txns, rules))
    opened = with_band(scored).withColumn("_t", window_start(F.col("created_at"), F.col("duration")))
    found = trailing_totals(opened, ["_t"], late=True).where("_t_late_n > 0")
    arrival = with_agg_value(found.withColumns({
        "window_rows": F.col("_t_n"), "window_sum": F.col("_t_whole") + F.col("_t_fraction"), "window_max": F.col("_t_max")
    })).withColumnRenamed("agg_value", "agg_arrival")
    final = with_agg_value(arrival.withColumns({
        "window_rows": F.col("_t_n") + F.col("_t_late_n"),
        "window_sum": (F.col("_t_whole") + F.col("_t_late_whole")) + (F.col("_t_fraction") + F.col("_t_late_fraction")),
        "window_max": F.greatest("_t_max", "_t_late_max"),
    })).withColumnRenamed("agg_value", "agg_final")
    alerts = {f"alert_{when}": F.col(f"agg_{when}") >= F.col("rule_amount") for when in ("arrival", "final")}
    return (
        final.withColumns(alerts).where("alert_arrival OR alert_final")
        .select("seq", *KEY, F.col("_t_late_n").alias("late_rows"), "agg_arrival", "agg_final", *alerts)
    )


def repair_records(records: DataFrame, kind: str, table_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Accepted rows of a JSON topic, and those recovered from rejects whose only fault is numbers sent as text.

    The recovered rows are written to ``table_path``, all other rejected records with raw
    value and reason to ``quarantine_path``. ``kind`` is ``"txn"`` or ``"rule"``.
    """
    decode, whole, any_number = {
        "txn": (decode_txn_json, ["id", "user_id", "receiver", "created_at"], ["amount"]),
        "rule": (decode_rule_json, ["duration"], ["amount"]),
    }[kind]
    accepted, rejected = decode(records)
    rejected = materialize(rejected)
    mended = rejected.select(
        F.col("seq").alias("msg_seq"), "topic_partition", "topic_offset", F.lit(None).cast("timestamp").alias("record_ts"),
        unquote_numbers(F.col("value"), whole, any_number).alias("value"),
    )
    decode(mended, dedupe=False)[0].drop("topic_partition", "topic_offset").write.mode("overwrite").parquet(table_path)
    repaired = records.sparkSession.read.schema(accepted.schema).parquet(table_path)
    rejected.join(repaired.select("seq"), "seq", "left_anti").write.mode("overwrite").parquet(quarantine_path)
    return accepted, repaired


def repaired_alert_changes(txns: DataFrame, rules: DataFrame, repaired_txns: DataFrame, repaired_rules: DataFrame) -> DataFrame:
    """Alerts that the replay raises only with, or only without, the repaired records.

    Nothing changes for an account and card type without a repaired transaction or
    rule, so only the others are replayed.
    """
    cards = repaired_rules.select("card_type").distinct()
    accounts = repaired_txns.select(*KEY).distinct()
    marked = txns.withColumn("is_repaired", F.lit(False)).unionByName(repaired_txns.withColumn("is_repaired", F.lit(True)))
    touched = materialize(
        marked.join(cards, "card_type", "left_semi")
        .unionByName(marked.join(cards, "card_type", "left_anti").join(accounts, KEY, "left_semi"))
    )

    def replayed(of: DataFrame, under: DataFrame, name: str) -> DataFrame:
        return scored_window_values(of, under).select(
            "seq", F.col("agg_value").alias(f"agg_{name}"), (F.col("agg_value") >= F.col("rule_amount")).alias(f"in_{name}")
        )

    strict = replayed(touched.where(~F.col("is_repaired")), rules, "strict")
    repaired = replayed(touched, rules.unionByName(repaired_rules), "repaired")
    flags = {name: F.coalesce(name, F.lit(False)) for name in ("in_strict", "in_repaired")}
    changed = strict.join(repaired, "seq", "full_outer").withColumns(flags).where("in_strict <> in_repaired")
    return changed.join(touched.select("seq", *KEY, "is_repaired"), "seq").select(
        "seq", *KEY, "is_repaired", *flags, "agg_strict", "agg_repaired"
    )
