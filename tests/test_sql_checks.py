"""Every job with check SQL returns exactly what the SQL states, on two data folders."""

import os

import pytest

from tests.compare import diff, duck, rows_of_spark, rows_of_sql
from vigil.plans import jobs, jobs_sql, replay

# (job, check SQL, columns compared).  alerted_at is a clock and is
# compared separately.
CASES = [
    ("detect_alerts", replay.DETECT_ALERTS_SQL, ["seq", "id", "user_id", "card_type", "window_type", "agg_value", "rule_amount", "message"]),
    ("detect_alerts_evict", replay.DETECT_ALERTS_EVICT_SQL, ["seq", "id", "user_id", "card_type", "window_type", "agg_value", "rule_amount", "message"]),
    ("detect_alerts_current_rules", jobs_sql.DETECT_ALERTS_CURRENT_RULES_SQL, ["seq", "id", "user_id", "card_type", "window_type", "agg_value", "rule_amount", "message"]),
    ("trailing_sum", jobs_sql.TRAILING_SUM_SQL, ["seq", "trailing_sum"]),
    ("trailing_avg", jobs_sql.TRAILING_AVG_SQL, ["seq", "trailing_avg"]),
    ("trailing_max", jobs_sql.TRAILING_MAX_SQL, ["seq", "trailing_max"]),
    ("rule_selected_aggregate", jobs_sql.RULE_SELECTED_AGGREGATE_SQL, ["seq", "window_type", "agg_value"]),
    ("trailing_range_window", jobs_sql.TRAILING_RANGE_WINDOW_SQL, ["seq", "window_rows", "window_first"]),
    ("trailing_window_features", jobs_sql.TRAILING_WINDOW_FEATURES_SQL, ["seq", "window_rows", "window_sum", "window_min", "window_max", "window_avg"]),
    ("threshold_violations", jobs_sql.THRESHOLD_VIOLATIONS_SQL, ["seq", "agg_value", "rule_amount"]),
    ("alert_message", jobs_sql.ALERT_MESSAGE_SQL, ["seq", "message"]),
    ("alert_records", jobs_sql.ALERT_RECORDS_SQL, ["seq", "user_id", "card_type", "window_type", "message"]),
    ("custom_window_aggregate", jobs_sql.CUSTOM_WINDOW_AGGREGATE_SQL, ["seq", "window_type", "agg_value", "rule_amount"]),
    ("window_bounds", jobs_sql.WINDOW_BOUNDS_SQL, ["seq", "window_start", "window_end", "timer_ms", "evict_before_ms"]),
    ("history_band_join", jobs_sql.HISTORY_BAND_JOIN_SQL, ["t_seq", "h_seq"]),
    ("same_second_order", jobs_sql.SAME_SECOND_ORDER_SQL, ["seq", "peers_before", "peers_after"]),
    ("late_transactions", jobs_sql.LATE_TRANSACTIONS_SQL, ["seq", "lateness", "agg_value"]),
    ("history_eviction", jobs_sql.HISTORY_EVICTION_SQL, ["seq", "user_id", "card_type", "created_at"]),
    ("rejected_transactions", jobs_sql.REJECTED_TRANSACTIONS_SQL, ["seq", "reason"]),
    ("rejected_rules", jobs_sql.REJECTED_RULES_SQL, ["seq", "reason"]),
    ("rule_versions", jobs_sql.RULE_VERSIONS_SQL, ["valid_from", "valid_to", "card_type", "type", "amount", "duration"]),
    ("latest_rules", jobs_sql.LATEST_RULES_SQL, ["seq", "type", "amount", "duration", "card_type"]),
    ("rule_broadcast_join", jobs_sql.RULE_BROADCAST_JOIN_SQL, ["seq", "id", "user_id", "receiver", "amount", "created_at", "card_type", "rule_type", "rule_amount", "duration"]),
    ("rule_asof_join", jobs_sql.RULE_ASOF_JOIN_SQL, ["seq", "rule_seq", "rule_type", "rule_amount", "duration"]),
    ("ruled_transactions", jobs_sql.RULED_TRANSACTIONS_SQL, ["seq", "id", "user_id", "receiver", "amount", "created_at", "card_type"]),
    ("unruled_card_activity", jobs_sql.UNRULED_CARD_ACTIVITY_SQL, ["card_type", "dropped", "users", "first_seq", "last_seq"]),
    ("current_rules_upsert", jobs_sql.CURRENT_RULES_UPSERT_SQL, ["card_type", "type", "amount", "duration", "version_seq", "versions"]),
    ("alert_counts_by_card_day", jobs_sql.ALERT_COUNTS_BY_CARD_DAY_SQL, ["card_type", "day", "alerts", "users", "total_amount"]),
    ("top_alerted_users", jobs_sql.TOP_ALERTED_USERS_SQL, ["rank", "user_id", "alerts", "card_types"]),
    ("rule_backtest", jobs_sql.RULE_BACKTEST_SQL, ["rule_seq", "card_type", "scored", "alerts", "alert_share"]),
    ("limit_sweep", jobs_sql.LIMIT_SWEEP_SQL, ["card_type", "multiplier", "scored", "alerts"]),
    ("limit_calibration", jobs_sql.LIMIT_CALIBRATION_SQL, ["card_type", "scored", "suggested_limit", "alerts_at_limit", "current_limit"]),
    ("alert_window_contents", jobs_sql.ALERT_WINDOW_CONTENTS_SQL, ["alert_seq", "row_seq", "id", "amount", "created_at"]),
    ("rule_change_impact", jobs_sql.RULE_CHANGE_IMPACT_SQL, ["seq", "user_id", "card_type", "in_log", "in_current"]),
    ("retention_mode_diff", jobs_sql.RETENTION_MODE_DIFF_SQL, ["seq", "in_full", "in_evict", "agg_full", "agg_evict"]),
    ("repeated_transaction_ids", jobs_sql.REPEATED_TRANSACTION_IDS_SQL, ["id", "deliveries", "contents", "first_seq", "last_seq"]),
    ("key_activity_profile", jobs_sql.KEY_ACTIVITY_PROFILE_SQL, ["user_id", "card_type", "rows", "total_amount", "first_created", "last_created", "max_same_second"]),
    ("hot_keys", jobs_sql.HOT_KEYS_SQL, ["rank", "user_id", "card_type", "rows", "share"]),
    ("same_second_bursts", jobs_sql.SAME_SECOND_BURSTS_SQL, ["user_id", "card_type", "created_at", "rows", "total_amount", "max_amount", "span_us"]),
    ("arrival_disorder_profile", jobs_sql.ARRIVAL_DISORDER_PROFILE_SQL, ["card_type", "rows", "out_of_order", "future", "max_lag"]),
    ("fixed_window_features", jobs_sql.FIXED_WINDOW_FEATURES_SQL, ["seq", "n_1h", "sum_1h", "n_1d", "sum_1d", "n_7d", "sum_7d"]),
    ("message_redelivery_report", jobs_sql.MESSAGE_REDELIVERY_REPORT_SQL, ["topic_partition", "export_rows", "records", "doubled_rows", "redelivered", "empty"]),
    ("alert_cooldown_impact", jobs_sql.ALERT_COOLDOWN_IMPACT_SQL, ["card_type", "cooldown_s", "alerts", "suppressed"]),
    ("rule_limit_drift", jobs_sql.RULE_LIMIT_DRIFT_SQL, ["card_type", "week", "scored", "alerts", "alert_share", "share_change"]),
    ("rule_removal_replay", jobs_sql.RULE_REMOVAL_REPLAY_SQL, ["seq", "id", "user_id", "card_type", "window_type", "agg_value", "rule_amount"]),
    ("rule_change_window_overlap", jobs_sql.RULE_CHANGE_WINDOW_OVERLAP_SQL, ["seq", "user_id", "card_type", "rule_seq", "changes", "window_rows", "other_rule_rows"]),
    ("alerted_account_rings", jobs_sql.ALERTED_ACCOUNT_RINGS_SQL, ["account", "ring", "ring_accounts", "alerts_paid", "alerts_received"]),
    ("daily_history_totals", jobs_sql.DAILY_HISTORY_TOTALS_SQL, ["user_id", "card_type", "hour_start", "txns", "total_amount", "max_amount"]),
    ("late_alert_revision", jobs_sql.LATE_ALERT_REVISION_SQL, ["seq", "user_id", "card_type", "late_rows", "agg_arrival", "agg_final", "alert_arrival", "alert_final"]),
    ("pass_through_payments", jobs_sql.PASS_THROUGH_PAYMENTS_SQL, ["seq", "payer", "account", "amount_in", "payments_on", "paid_on"]),
    ("detect_alerts_incremental", replay.DETECT_ALERTS_SQL, ["seq", "id", "user_id", "card_type", "window_type", "agg_value", "rule_amount", "message"]),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name,sql,columns", CASES, ids=[c[0] for c in CASES])
def test_job_matches_check_sql(spark, folder, con, name, sql, columns):
    got = rows_of_spark(getattr(jobs, name)(spark, folder), columns)
    want = rows_of_sql(con, sql, columns)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, f"{name}: spark-only {only_spark} sql-only {only_sql}"


# The same jobs through the linear range plan for every key (the default plan
# only routes dense keys there).
RANGE_CASES = [
    ("detect_alerts", "full", replay.DETECT_ALERTS_SQL),
    ("detect_alerts", "evict", replay.DETECT_ALERTS_EVICT_SQL),
]


@pytest.mark.parametrize("name,retention,sql", RANGE_CASES, ids=[f"{c[0]}-{c[1]}" for c in RANGE_CASES])
def test_range_plan_matches_check_sql(spark, folder, con, name, retention, sql):
    from vigil.sources.tables import logs_from_dir

    txns, rules = logs_from_dir(spark, folder)
    columns = ["seq", "id", "user_id", "card_type", "window_type", "agg_value", "rule_amount", "message"]
    values = replay.scored_window_values(txns, rules, retention=retention, method="ranges")
    from vigil.operators.alerts import alert_rows, threshold_violations

    got = rows_of_spark(alert_rows(threshold_violations(values), now_s=0), columns)
    want = rows_of_sql(con, sql, columns)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, f"{name}: spark-only {only_spark} sql-only {only_sql}"


def test_range_plan_features_match_check_sql(spark, folder, con):
    from vigil.sources.tables import logs_from_dir

    txns, rules = logs_from_dir(spark, folder)
    columns = ["seq", "window_rows", "window_sum", "window_min", "window_max", "window_avg"]
    values = replay.scored_window_values(txns, rules, method="ranges")
    got = rows_of_spark(values, columns)
    want = rows_of_sql(con, jobs_sql.TRAILING_WINDOW_FEATURES_SQL, columns)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, f"spark-only {only_spark} sql-only {only_sql}"
    first = rows_of_spark(values, ["seq", "window_first"])
    assert not diff(first, rows_of_sql(con, jobs_sql.TRAILING_RANGE_WINDOW_SQL, ["seq", "window_first"]))[0]
