"""Named batch jobs over a data folder holding the stored logs and topic exports.

Each function takes a session and the folder (tables ``card_txns``,
``card_rules``, ``txn_messages``, ``rule_messages``, ``txn_avro_messages`` and
``rule_avro_messages`` as Parquet) and returns the job's result as a
DataFrame.  Jobs that must write tables write them under a fresh folder
inside the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.scalars import evict_before_ms, timer_ms, window_start
from vigil.operators import admission, approx, eviction, profiles, rules as rule_ops
from vigil.operators.alerts import alert_records as shape_alert_records
from vigil.operators.alerts import threshold_violations as violations_of
from vigil.operators.onward import pass_through_payments as payments_passed_on
from vigil.operators.ranges import trailing_count_sum
from vigil.operators.windows import window_pairs
from vigil.plans import history_totals, incremental, ingest, replay, reports, revision
from vigil.session import fresh_work_dir, save_table
from vigil.sources import avro_codec, json_codec, topics
from vigil.sources.tables import (
    logs_from_dir,
    read_broker_export,
    read_card_rules,
    read_card_txns,
    read_rule_lifecycle,
    read_topic_export,
    table_path,
)


def _logs(spark: SparkSession, data_dir: str):
    return logs_from_dir(spark, data_dir)


def _values(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    txns, rules = _logs(spark, data_dir)
    return replay.scored_window_values(txns, rules, **kw)


# Replay and its variants ---------------------------------------------------


def detect_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the rule log replayed over the whole transaction log, written as a table."""
    return replay.run_detect_alerts(
        spark,
        table_path(data_dir, "card_txns"),
        table_path(data_dir, "card_rules"),
        output_path=fresh_work_dir(spark, "alerts"),
    )


def detect_alerts_evict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the replay with the streaming job's history eviction, written as a table."""
    return replay.run_detect_alerts(
        spark,
        table_path(data_dir, "card_txns"),
        table_path(data_dir, "card_rules"),
        output_path=fresh_work_dir(spark, "alerts_evict"),
        retention="evict",
    )


def detect_alerts_current_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts when the latest rule of each card type applies to every transaction."""
    txns, rules = _logs(spark, data_dir)
    return replay.detect_alerts(txns, rules, rule_mode="current")


def threshold_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored transactions whose window aggregate reaches the rule's limit."""
    return violations_of(_values(spark, data_dir)).select("seq", "agg_value", "rule_amount")


def alert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five published alert fields of each alert."""
    return shape_alert_records(detect_alerts(spark, data_dir))


def alert_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert text of each alert."""
    return detect_alerts(spark, data_dir).select("seq", "message")


def alert_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processing-clock stamp of each alert."""
    return detect_alerts(spark, data_dir).select("seq", "alerted_at")


def custom_window_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts with COUNT and MEDIAN registered as selectable aggregates."""
    txns, rules = _logs(spark, data_dir)
    return reports.custom_window_aggregate(txns, rules)


# Window values -------------------------------------------------------------


def trailing_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return _values(spark, data_dir).select("seq", F.col("window_sum").alias("trailing_sum"))


def trailing_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return _values(spark, data_dir).select("seq", F.col("window_avg").alias("trailing_avg"))


def trailing_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return _values(spark, data_dir).select(
        "seq", F.greatest(F.col("window_max"), F.lit(0.0)).alias("trailing_max")
    )


def rule_selected_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _values(spark, data_dir).select("seq", F.col("rule_type").alias("window_type"), "agg_value")


def trailing_range_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return _values(spark, data_dir).select("seq", "window_rows", "window_first")


def trailing_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _values(spark, data_dir).select(
        "seq", "window_rows", "window_sum", "window_min", "window_max", "window_avg"
    )


def fixed_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and sums over fixed trailing windows of one hour, one day and seven days."""
    txns, _ = _logs(spark, data_dir)
    valid = admission.valid_transactions(txns)
    return trailing_count_sum(valid, {"1h": 3_600, "1d": 86_400, "7d": 604_800})


def same_second_order(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, rules = _logs(spark, data_dir)
    return profiles.same_second_order(admission.scored_transactions(txns, rules))


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, rules = _logs(spark, data_dir)
    scored = admission.scored_transactions(txns, rules)
    return scored.select(
        "seq",
        window_start(F.col("created_at"), F.col("duration")).alias("window_start"),
        F.col("created_at").cast("long").alias("window_end"),
        timer_ms(F.col("created_at")).alias("timer_ms"),
        evict_before_ms(F.col("created_at"), F.col("duration")).alias("evict_before_ms"),
    )


def history_band_join(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, rules = _logs(spark, data_dir)
    pairs = window_pairs(admission.scored_transactions(txns, rules))
    return pairs.select("t_seq", "h_seq")


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, rules = _logs(spark, data_dir)
    return reports.late_transactions(txns, rules)


def history_eviction(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, rules = _logs(spark, data_dir)
    return eviction.history_eviction(admission.scored_transactions(txns, rules))


# Rules and admission -------------------------------------------------------


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, _ = _logs(spark, data_dir)
    out = fresh_work_dir(spark, "rejected_transactions")
    admission.rejected_transactions(txns).write.parquet(out)
    return spark.read.parquet(out)


def rejected_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rules = _logs(spark, data_dir)
    out = fresh_work_dir(spark, "rejected_rules")
    rule_ops.rejected_rules(rules).write.parquet(out)
    return spark.read.parquet(out)


def rule_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rules = _logs(spark, data_dir)
    return rule_ops.rule_versions(rules)


def latest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rules = _logs(spark, data_dir)
    return rule_ops.latest_rules(rules)


def rule_broadcast_join(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, rules = _logs(spark, data_dir)
    return rule_ops.rule_broadcast_join(txns, rules)


def rule_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, rules = _logs(spark, data_dir)
    return rule_ops.rule_asof_join(txns, rules)


def ruled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, rules = _logs(spark, data_dir)
    return admission.ruled_transactions(txns, rules)


def current_rules_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current rule table after merging the rule log in two batches."""
    _, rules = _logs(spark, data_dir)
    table = fresh_work_dir(spark, "current_rules")
    middle = rules.agg(F.percentile_approx("seq", 0.5)).collect()[0][0]
    ingest.upsert_current_rules(spark, rules.where(F.col("seq") >= middle), table, version=1)
    return ingest.upsert_current_rules(spark, rules.where(F.col("seq") < middle), table, version=2)


def unruled_card_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, rules = _logs(spark, data_dir)
    return profiles.unruled_card_activity(txns, rules)


# Reports -------------------------------------------------------------------


def alert_counts_by_card_day(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, rules = _logs(spark, data_dir)
    return reports.alert_counts_by_card_day(txns, rules)


def top_alerted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, rules = _logs(spark, data_dir)
    return reports.top_alerted_users(txns, rules)


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, rules = _logs(spark, data_dir)
    return reports.rule_backtest(txns, rules)


def limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, rules = _logs(spark, data_dir)
    return reports.limit_sweep(txns, rules)


def limit_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, rules = _logs(spark, data_dir)
    return reports.limit_calibration(txns, rules)


def alert_window_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, rules = _logs(spark, data_dir)
    return reports.alert_window_contents(txns, rules)


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, rules = _logs(spark, data_dir)
    return reports.rule_change_impact(txns, rules)


def retention_mode_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, rules = _logs(spark, data_dir)
    return reports.retention_mode_diff(txns, rules)


def alert_cooldown_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per card type a cool-down of 1 minute, 10 minutes, 1 hour or 1 day would suppress."""
    txns, rules = _logs(spark, data_dir)
    return reports.alert_cooldown_impact(txns, rules)


def sampled_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, rules = _logs(spark, data_dir)
    return reports.sampled_alerts(txns, rules)


def rule_limit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, rules = _logs(spark, data_dir)
    return reports.rule_limit_drift(txns, rules)


def hot_key_window_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, rules = _logs(spark, data_dir)
    return reports.hot_key_window_cost(txns, rules)


def redelivery_alert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, rules = _logs(spark, data_dir)
    return reports.redelivery_alert_impact(txns, rules)


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, rules = _logs(spark, data_dir)
    return reports.alert_cases(txns, rules)


def rule_removal_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the replay under the rule log with removals and expiries, written as a table."""
    txns = read_card_txns(spark, table_path(data_dir, "card_txns"))
    changes = read_rule_lifecycle(spark, table_path(data_dir, "rule_lifecycle"))
    return save_table(reports.rule_removal_replay(txns, changes), "rule_removal_replay")


def rule_change_window_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, rules = _logs(spark, data_dir)
    return reports.rule_change_window_overlap(txns, rules)


def alerted_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, rules = _logs(spark, data_dir)
    return reports.alerted_account_rings(txns, rules)


# Profiles of the transaction log ------------------------------------------


def repeated_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, _ = _logs(spark, data_dir)
    return profiles.repeated_transaction_ids(txns)


def key_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, _ = _logs(spark, data_dir)
    return profiles.key_activity_profile(txns)


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, _ = _logs(spark, data_dir)
    return profiles.hot_keys(txns)


def same_second_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, _ = _logs(spark, data_dir)
    return profiles.same_second_bursts(txns)


def arrival_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, _ = _logs(spark, data_dir)
    return profiles.arrival_disorder_profile(txns)


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, _ = _logs(spark, data_dir)
    return approx.approx_arrival_lag_quantiles(txns)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, _ = _logs(spark, data_dir)
    return approx.approx_amount_quantiles(txns)


def approx_distinct_keys_per_card(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, _ = _logs(spark, data_dir)
    return approx.approx_distinct_keys_per_card(txns)


def approx_alerted_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_alerted_users_per_day(detect_alerts(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, _ = _logs(spark, data_dir)
    return approx.approx_heavy_users(txns)


# Topic exports -------------------------------------------------------------


def _export(spark: SparkSession, data_dir: str, name: str, versioned: bool = False) -> DataFrame:
    return read_topic_export(spark, table_path(data_dir, name), versioned=versioned)


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write a table and return what was written."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _split_written(decoded: tuple[DataFrame, DataFrame], name: str) -> DataFrame:
    """Write the rejected records of a decoder beside its accepted rows and return the latter."""
    accepted, rejected = decoded
    out = fresh_work_dir(accepted.sparkSession, name)
    rejected.write.parquet(f"{out}/rejects")
    return _written(accepted, f"{out}/accepted")


def decode_txn_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_written(json_codec.decode_txn_json(_export(spark, data_dir, "txn_messages")), "decode_txn_json")


def decode_rule_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_written(json_codec.decode_rule_json(_export(spark, data_dir, "rule_messages")), "decode_rule_json")


def read_txn_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_written(avro_codec.read_txn_avro(_export(spark, data_dir, "txn_avro_messages")), "read_txn_avro")


def read_rule_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_written(avro_codec.read_rule_avro(_export(spark, data_dir, "rule_avro_messages", versioned=True)), "read_rule_avro")


def encode_alert_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the alerts as JSON lines; returns each alert's line."""
    alerts = detect_alerts(spark, data_dir)
    json_codec.write_alert_lines(alerts, fresh_work_dir(spark, "encode_alert_json"))
    return json_codec.encode_alert_json(alerts)


def write_alert_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the alerts as Avro files; returns each alert's record as bytes."""
    alerts = detect_alerts(spark, data_dir)
    avro_codec.write_alert_files(alerts, fresh_work_dir(spark, "write_alert_avro"))
    return avro_codec.write_alert_avro(alerts)


def message_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.message_redelivery_report(_export(spark, data_dir, "txn_messages"))


def ingest_txn_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_work_dir(spark, "ingest_txn_messages")
    return ingest.ingest_txn_messages(
        spark, table_path(data_dir, "txn_messages"), f"{out}/card_txns", f"{out}/rejects"
    )


def ingest_rule_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_work_dir(spark, "ingest_rule_messages")
    return ingest.ingest_rule_messages(
        spark, table_path(data_dir, "rule_messages"), f"{out}/card_rules", f"{out}/rejects"
    )


def replay_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_work_dir(spark, "replay_topic_archive")
    return ingest.replay_topic_archive(
        spark,
        table_path(data_dir, "txn_messages"),
        table_path(data_dir, "rule_messages"),
        f"{out}/alerts",
        f"{out}/rejects",
    )


def replay_broker_export(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_work_dir(spark, "replay_broker_export")
    return ingest.replay_broker_export(
        read_broker_export(spark, table_path(data_dir, "txn_broker_export")), _export(spark, data_dir, "rule_messages"),
        f"{out}/alerts", f"{out}/rejects",
    )


def detect_alerts_incremental(spark: SparkSession, data_dir: str, intervals: int = 3) -> DataFrame:
    """Score the log in consecutive arrival intervals appended to one table.

    The last interval is run twice to show that a re-run replaces its alerts.
    """
    txns = read_card_txns(spark, table_path(data_dir, "card_txns"))
    rules = read_card_rules(spark, table_path(data_dir, "card_rules"))
    lo, hi = txns.agg(F.min("seq"), F.max("seq")).collect()[0]
    table = fresh_work_dir(spark, "alerts_incremental")
    if lo is None:
        return incremental.detect_alerts_between(txns, rules, 0, 1)
    bounds = [lo + (hi + 1 - lo) * i // intervals for i in range(intervals)] + [hi + 1]
    for start, end in zip(bounds[:-1], bounds[1:]):
        incremental.append_alerts_between(spark, txns, rules, start, end, table)
    incremental.append_alerts_between(spark, txns, rules, bounds[-2], bounds[-1], table)
    return incremental.read_alert_table(spark, table)


def daily_history_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly history totals, extended by one arrival day after another; the last day is run twice, which changes nothing."""
    txns, rules = _logs(spark, data_dir)
    table = fresh_work_dir(spark, "history_totals")
    days = history_totals.arrival_days(txns)
    for day in [*days, *days[-1:]] or [0]:
        history_totals.extend_history_totals(txns, rules, table, range(day, day + 1))
    return history_totals.read_history_totals(spark, table)


# Looking back ----------------------------------------------------------------


def late_alert_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    return revision.late_alert_revision(*_logs(spark, data_dir))


def pass_through_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments_passed_on(read_card_txns(spark, table_path(data_dir, "card_txns")))


def repair_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rejected records with numbers sent as text, and compare the alerts with and without them."""
    out = fresh_work_dir(spark, "repair_rejected_messages")
    txns, repaired_txns = revision.repair_records(_export(spark, data_dir, "txn_messages"), "txn", f"{out}/card_txns", f"{out}/txn_rejects")
    rules, repaired_rules = revision.repair_records(_export(spark, data_dir, "rule_messages"), "rule", f"{out}/card_rules", f"{out}/rule_rejects")
    return revision.repaired_alert_changes(txns, rules, repaired_txns, repaired_rules)
