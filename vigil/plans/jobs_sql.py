"""Check SQL (DuckDB) stating what the jobs in ``jobs`` return.

The tables are views named after the stored logs (card_txns, card_rules,
txn_messages, ...).  These statements spell each result out directly, with
self-joins instead of the engine's plans, and serve as independent checks.
Window sums are exact: whole and fractional parts are added separately.
"""

VALID_RULES = """
valid_rules AS (
  SELECT * FROM card_rules
  WHERE card_type IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)
    AND duration IS NOT NULL AND duration >= 0
)"""

VALID_TXNS = """
valid_txns AS (
  SELECT * FROM card_txns
  WHERE user_id IS NOT NULL AND card_type IS NOT NULL AND created_at IS NOT NULL
    AND amount IS NOT NULL AND isfinite(amount)
)"""

SCORED_LOG = """
scored AS (
  SELECT t.*, r.seq AS rule_seq, r.type AS window_type, r.amount::DOUBLE AS rule_amount, r.duration
  FROM valid_txns t ASOF JOIN valid_rules r ON t.card_type = r.card_type AND t.seq >= r.seq
)"""

SCORED_CURRENT = """
latest AS (
  SELECT seq, type, amount, duration, card_type FROM (
    SELECT *, row_number() OVER (PARTITION BY card_type ORDER BY seq DESC) AS pos FROM valid_rules)
  WHERE pos = 1
), scored AS (
  SELECT t.*, r.seq AS rule_seq, r.type AS window_type, r.amount::DOUBLE AS rule_amount, r.duration
  FROM valid_txns t JOIN latest r ON t.card_type = r.card_type
)"""

PAIRS = """
pairs AS (
  SELECT a.seq AS t_seq, b.seq AS h_seq, b.id AS h_id, b.amount::DOUBLE AS h_amount,
         b.created_at AS h_created_at, a.window_type AS t_type
  FROM scored a JOIN scored b
    ON a.user_id = b.user_id AND a.card_type = b.card_type AND b.seq <= a.seq
   AND b.created_at BETWEEN a.created_at - a.duration AND a.created_at
)"""

STATS = """
stats AS (
  SELECT t_seq AS seq, count(*) AS window_rows,
         sum(floor(h_amount)) + sum(h_amount - floor(h_amount)) AS window_sum,
         max(h_amount) AS window_max, min(h_amount) AS window_min,
         min(h_created_at) AS window_first,
         median(h_amount) AS window_median
  FROM pairs GROUP BY t_seq
), vals AS (
  SELECT s.*, w.window_rows, w.window_sum, w.window_max, w.window_min, w.window_first,
         w.window_sum / w.window_rows AS window_avg, w.window_median,
         CASE WHEN s.window_type = 'SUM' THEN w.window_sum
              WHEN s.window_type = 'MAX' THEN greatest(w.window_max, 0.0)
              ELSE w.window_sum / w.window_rows END AS agg_value
  FROM scored s JOIN stats w USING (seq)
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


WINDOW_VALUES = _with(VALID_RULES, VALID_TXNS, SCORED_LOG, PAIRS, STATS)
WINDOW_VALUES_CURRENT = _with(VALID_RULES, VALID_TXNS, SCORED_CURRENT, PAIRS, STATS)

MESSAGE = "'Rule violated! ' || agg_value::VARCHAR || ' is greater than limit ' || rule_amount::VARCHAR"
CLOCK = "CAST(epoch(current_timestamp) AS BIGINT)"
ALERT_SELECT = f"""
SELECT seq, id, user_id, card_type, window_type, agg_value, rule_amount,
       {MESSAGE} AS message, {CLOCK} AS alerted_at
FROM vals WHERE agg_value >= rule_amount
"""

DETECT_ALERTS_CURRENT_RULES_SQL = WINDOW_VALUES_CURRENT + ALERT_SELECT

TRAILING_SUM_SQL = WINDOW_VALUES + "SELECT seq, window_sum AS trailing_sum FROM vals"
TRAILING_AVG_SQL = WINDOW_VALUES + "SELECT seq, window_avg AS trailing_avg FROM vals"
TRAILING_MAX_SQL = WINDOW_VALUES + "SELECT seq, greatest(window_max, 0.0) AS trailing_max FROM vals"
RULE_SELECTED_AGGREGATE_SQL = WINDOW_VALUES + "SELECT seq, window_type, agg_value FROM vals"
TRAILING_RANGE_WINDOW_SQL = WINDOW_VALUES + "SELECT seq, window_rows, window_first FROM vals"
TRAILING_WINDOW_FEATURES_SQL = (
    WINDOW_VALUES + "SELECT seq, window_rows, window_sum, window_min, window_max, window_avg FROM vals"
)
THRESHOLD_VIOLATIONS_SQL = WINDOW_VALUES + "SELECT seq, agg_value, rule_amount FROM vals WHERE agg_value >= rule_amount"
ALERT_MESSAGE_SQL = WINDOW_VALUES + f"SELECT seq, {MESSAGE} AS message FROM vals WHERE agg_value >= rule_amount"
ALERT_RECORDS_SQL = WINDOW_VALUES + (
    f"SELECT seq, user_id, card_type, window_type, {MESSAGE} AS message, {CLOCK} AS alerted_at "
    "FROM vals WHERE agg_value >= rule_amount"
)
CUSTOM_WINDOW_AGGREGATE_SQL = WINDOW_VALUES + """
SELECT seq, window_type, agg_value, rule_amount FROM (
  SELECT seq, window_type, rule_amount,
         CASE WHEN window_type = 'SUM' THEN window_sum
              WHEN window_type = 'MAX' THEN greatest(window_max, 0.0)
              WHEN window_type = 'COUNT' THEN window_rows::DOUBLE
              WHEN window_type = 'MEDIAN' THEN window_median
              ELSE window_avg END AS agg_value
  FROM vals) WHERE agg_value >= rule_amount
"""
WINDOW_BOUNDS_SQL = _with(VALID_RULES, VALID_TXNS, SCORED_LOG) + """
SELECT seq, created_at - duration AS window_start, created_at AS window_end,
       created_at * 1000 AS timer_ms, (created_at - duration) * 1000 AS evict_before_ms
FROM scored
"""
HISTORY_BAND_JOIN_SQL = _with(VALID_RULES, VALID_TXNS, SCORED_LOG, PAIRS) + "SELECT t_seq, h_seq FROM pairs"
SAME_SECOND_ORDER_SQL = _with(VALID_RULES, VALID_TXNS, SCORED_LOG) + """
SELECT a.seq,
       count(*) FILTER (WHERE b.seq < a.seq) AS peers_before,
       count(*) FILTER (WHERE b.seq > a.seq) AS peers_after
FROM scored a JOIN scored b
  ON a.user_id = b.user_id AND a.card_type = b.card_type AND a.created_at = b.created_at
GROUP BY a.seq
"""
LATE_TRANSACTIONS_SQL = WINDOW_VALUES + """
SELECT seq, seen - created_at AS lateness, agg_value FROM (
  SELECT seq, created_at, agg_value,
         max(created_at) OVER (PARTITION BY user_id, card_type ORDER BY seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM vals) WHERE created_at < seen
"""
HISTORY_EVICTION_SQL = _with(VALID_RULES, VALID_TXNS, SCORED_LOG) + """
SELECT b.seq, b.user_id, b.card_type, b.created_at FROM scored b
WHERE NOT EXISTS (
  SELECT 1 FROM scored c
  WHERE c.user_id = b.user_id AND c.card_type = b.card_type
    AND c.seq >= b.seq AND b.created_at < c.created_at - c.duration)
"""
REJECTED_TRANSACTIONS_SQL = """
SELECT seq, CASE WHEN user_id IS NULL THEN 'null_user_id'
                 WHEN card_type IS NULL THEN 'null_card_type'
                 WHEN created_at IS NULL THEN 'null_created_at'
                 WHEN amount IS NULL THEN 'null_amount'
                 ELSE 'nonfinite_amount' END AS reason
FROM card_txns
WHERE user_id IS NULL OR card_type IS NULL OR created_at IS NULL OR amount IS NULL OR NOT isfinite(amount)
"""
REJECTED_RULES_SQL = """
SELECT seq, CASE WHEN card_type IS NULL THEN 'null_card_type'
                 WHEN amount IS NULL THEN 'null_amount'
                 WHEN NOT isfinite(amount) THEN 'nonfinite_amount'
                 WHEN duration IS NULL THEN 'null_duration'
                 ELSE 'negative_duration' END AS reason
FROM card_rules
WHERE card_type IS NULL OR amount IS NULL OR NOT isfinite(amount) OR duration IS NULL OR duration < 0
"""
RULE_VERSIONS_SQL = _with(VALID_RULES) + """
SELECT seq AS valid_from, lead(seq) OVER (PARTITION BY card_type ORDER BY seq) AS valid_to,
       card_type, type, amount, duration
FROM valid_rules
"""
LATEST_RULES_SQL = _with(VALID_RULES) + """
SELECT seq, type, amount, duration, card_type FROM (
  SELECT *, row_number() OVER (PARTITION BY card_type ORDER BY seq DESC) AS pos FROM valid_rules)
WHERE pos = 1
"""
RULE_BROADCAST_JOIN_SQL = _with(VALID_RULES) + """, latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY card_type ORDER BY seq DESC) AS pos FROM valid_rules)
  WHERE pos = 1)
SELECT t.seq, t.id, t.user_id, t.receiver, t.amount, t.created_at, t.card_type,
       r.type AS rule_type, r.amount::DOUBLE AS rule_amount, r.duration
FROM card_txns t JOIN latest r ON t.card_type = r.card_type
"""
RULE_ASOF_JOIN_SQL = _with(VALID_RULES) + """
SELECT t.seq, r.seq AS rule_seq, r.type AS rule_type, r.amount::DOUBLE AS rule_amount, r.duration
FROM card_txns t ASOF JOIN valid_rules r ON t.card_type = r.card_type AND t.seq >= r.seq
WHERE t.card_type IS NOT NULL
"""
RULED_TRANSACTIONS_SQL = _with(VALID_RULES, VALID_TXNS, SCORED_LOG) + """
SELECT seq, id, user_id, receiver, amount, created_at, card_type FROM scored
"""
UNRULED_CARD_ACTIVITY_SQL = _with(VALID_RULES, VALID_TXNS, SCORED_LOG) + """
SELECT card_type, count(*) AS dropped, count(DISTINCT user_id) AS users,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM valid_txns WHERE seq NOT IN (SELECT seq FROM scored)
GROUP BY card_type
"""
CURRENT_RULES_UPSERT_SQL = _with(VALID_RULES) + """
SELECT card_type, type, amount, duration, seq AS version_seq, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY card_type ORDER BY seq DESC) AS pos,
         count(*) OVER (PARTITION BY card_type) AS versions
  FROM valid_rules)
WHERE pos = 1
"""
ALERT_COUNTS_BY_CARD_DAY_SQL = WINDOW_VALUES + """
SELECT card_type, CAST(make_timestamp(seq) AS DATE) AS day, count(*) AS alerts,
       count(DISTINCT user_id) AS users,
       sum(floor(amount::DOUBLE)) + sum(amount::DOUBLE - floor(amount::DOUBLE)) AS total_amount
FROM vals WHERE agg_value >= rule_amount
GROUP BY ALL
"""
TOP_ALERTED_USERS_SQL = WINDOW_VALUES + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY alerts DESC, user_id) AS INTEGER) AS rank, user_id, alerts, card_types
  FROM (SELECT user_id, count(*) AS alerts, count(DISTINCT card_type) AS card_types
        FROM vals WHERE agg_value >= rule_amount GROUP BY user_id))
WHERE rank <= 100
"""
RULE_BACKTEST_SQL = WINDOW_VALUES + """
SELECT r.seq AS rule_seq, r.card_type, count(v.seq) AS scored,
       count(v.seq) FILTER (WHERE v.agg_value >= v.rule_amount) AS alerts,
       CASE WHEN count(v.seq) > 0
            THEN (count(v.seq) FILTER (WHERE v.agg_value >= v.rule_amount))::DOUBLE / count(v.seq) END AS alert_share
FROM valid_rules r LEFT JOIN vals v ON v.rule_seq = r.seq
GROUP BY r.seq, r.card_type
"""
LIMIT_SWEEP_SQL = WINDOW_VALUES_CURRENT + """
SELECT l.card_type, m.multiplier, count(v.seq) AS scored,
       count(v.seq) FILTER (WHERE v.agg_value >= m.multiplier * v.rule_amount) AS alerts
FROM latest l CROSS JOIN (SELECT unnest([0.5, 0.75, 1.0, 1.25, 1.5, 2.0]) AS multiplier) m
LEFT JOIN vals v ON v.card_type = l.card_type
GROUP BY l.card_type, m.multiplier
"""
LIMIT_CALIBRATION_SQL = WINDOW_VALUES_CURRENT + """, per_card AS (
  SELECT card_type, count(*) AS scored, greatest(1, floor(0.01 * count(*)))::BIGINT AS k,
         max(rule_amount) AS current_limit
  FROM vals GROUP BY card_type
), ranked AS (
  SELECT v.card_type, v.agg_value, row_number() OVER (PARTITION BY v.card_type ORDER BY v.agg_value DESC) AS pos
  FROM vals v
), limits AS (
  SELECT r.card_type, r.agg_value AS suggested_limit
  FROM ranked r JOIN per_card p ON r.card_type = p.card_type AND r.pos = p.k
)
SELECT p.card_type, p.scored, l.suggested_limit,
       (SELECT count(*) FROM vals v WHERE v.card_type = p.card_type AND v.agg_value >= l.suggested_limit) AS alerts_at_limit,
       p.current_limit
FROM per_card p JOIN limits l USING (card_type)
"""
ALERT_WINDOW_CONTENTS_SQL = WINDOW_VALUES + """
SELECT p.t_seq AS alert_seq, p.h_seq AS row_seq, p.h_id AS id, p.h_amount AS amount, p.h_created_at AS created_at
FROM pairs p JOIN vals v ON v.seq = p.t_seq WHERE v.agg_value >= v.rule_amount
"""
REPEATED_TRANSACTION_IDS_SQL = """
SELECT id, count(*) AS deliveries,
       count(DISTINCT (user_id, receiver, amount, created_at, card_type)) AS contents,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM card_txns WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""
KEY_ACTIVITY_PROFILE_SQL = _with(VALID_TXNS) + """
SELECT user_id, card_type, count(*) AS rows,
       sum(floor(amount::DOUBLE)) + sum(amount::DOUBLE - floor(amount::DOUBLE)) AS total_amount,
       min(created_at) AS first_created, max(created_at) AS last_created,
       (SELECT max(c) FROM (SELECT count(*) AS c FROM valid_txns s
                            WHERE s.user_id = v.user_id AND s.card_type = v.card_type GROUP BY s.created_at)) AS max_same_second
FROM valid_txns v GROUP BY user_id, card_type
"""
HOT_KEYS_SQL = _with(VALID_TXNS) + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY rows DESC, user_id, card_type) AS INTEGER) AS rank,
         user_id, card_type, rows, rows / (SELECT count(*) FROM valid_txns)::DOUBLE AS share
  FROM (SELECT user_id, card_type, count(*) AS rows FROM valid_txns GROUP BY ALL))
WHERE rank <= 20
"""
SAME_SECOND_BURSTS_SQL = _with(VALID_TXNS) + """
SELECT user_id, card_type, created_at, count(*) AS rows,
       sum(floor(amount::DOUBLE)) + sum(amount::DOUBLE - floor(amount::DOUBLE)) AS total_amount,
       max(amount::DOUBLE) AS max_amount, max(seq) - min(seq) AS span_us
FROM valid_txns GROUP BY ALL HAVING count(*) >= 3
"""
ARRIVAL_DISORDER_PROFILE_SQL = _with(VALID_TXNS) + """
SELECT card_type, count(*) AS rows,
       count(*) FILTER (WHERE created_at < seen) AS out_of_order,
       count(*) FILTER (WHERE created_at > seq // 1000000) AS future,
       max(seq // 1000000 - created_at) AS max_lag
FROM (SELECT *, max(created_at) OVER (PARTITION BY user_id, card_type ORDER BY seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM valid_txns)
GROUP BY card_type
"""
FIXED_WINDOW_FEATURES_SQL = _with(VALID_TXNS) + """
SELECT a.seq,
  count(*) FILTER (WHERE b.created_at >= a.created_at - 3600) AS n_1h,
  coalesce(sum(floor(b.amount::DOUBLE)) FILTER (WHERE b.created_at >= a.created_at - 3600), 0)
    + coalesce(sum(b.amount::DOUBLE - floor(b.amount::DOUBLE)) FILTER (WHERE b.created_at >= a.created_at - 3600), 0) AS sum_1h,
  count(*) FILTER (WHERE b.created_at >= a.created_at - 86400) AS n_1d,
  coalesce(sum(floor(b.amount::DOUBLE)) FILTER (WHERE b.created_at >= a.created_at - 86400), 0)
    + coalesce(sum(b.amount::DOUBLE - floor(b.amount::DOUBLE)) FILTER (WHERE b.created_at >= a.created_at - 86400), 0) AS sum_1d,
  count(*) AS n_7d,
  sum(floor(b.amount::DOUBLE)) + sum(b.amount::DOUBLE - floor(b.amount::DOUBLE)) AS sum_7d
FROM valid_txns a JOIN valid_txns b
  ON a.user_id = b.user_id AND a.card_type = b.card_type AND b.seq <= a.seq
 AND b.created_at BETWEEN a.created_at - 604800 AND a.created_at
GROUP BY a.seq
"""
MESSAGE_REDELIVERY_REPORT_SQL = """
WITH recs AS (SELECT DISTINCT ON (topic_partition, topic_offset) * FROM txn_messages),
firsts AS (SELECT value, min(msg_seq) AS first_seq FROM recs WHERE value IS NOT NULL GROUP BY value)
SELECT p.topic_partition, p.export_rows, p.records, p.export_rows - p.records AS doubled_rows,
       coalesce(f.redelivered, 0) AS redelivered, coalesce(f.empty, 0) AS empty
FROM (SELECT topic_partition, count(*) AS export_rows, count(DISTINCT topic_offset) AS records
      FROM txn_messages GROUP BY topic_partition) p
LEFT JOIN (SELECT r.topic_partition,
                  count(*) FILTER (WHERE r.value IS NOT NULL AND r.msg_seq > fs.first_seq) AS redelivered,
                  count(*) FILTER (WHERE r.value IS NULL OR octet_length(r.value) = 0) AS empty
           FROM recs r LEFT JOIN firsts fs ON r.value = fs.value GROUP BY r.topic_partition) f
  USING (topic_partition)
"""
EVICT_FILTER = """
   AND NOT EXISTS (SELECT 1 FROM scored c
                   WHERE c.user_id = a.user_id AND c.card_type = a.card_type
                     AND c.seq >= b.seq AND c.seq < a.seq
                     AND b.created_at < c.created_at - c.duration)"""
PAIRS_EVICT = PAIRS.replace(
    "   AND b.created_at BETWEEN a.created_at - a.duration AND a.created_at\n",
    "   AND b.created_at BETWEEN a.created_at - a.duration AND a.created_at" + EVICT_FILTER + "\n",
)
RETENTION_MODE_DIFF_SQL = (
    "WITH full_vals AS (" + WINDOW_VALUES + " SELECT seq, agg_value, agg_value >= rule_amount AS hit FROM vals),\n"
    "evict_vals AS (" + _with(VALID_RULES, VALID_TXNS, SCORED_LOG, PAIRS_EVICT, STATS)
    + " SELECT seq, agg_value, agg_value >= rule_amount AS hit FROM vals)\n"
    "SELECT f.seq, f.hit AS in_full, e.hit AS in_evict, f.agg_value AS agg_full, e.agg_value AS agg_evict\n"
    "FROM full_vals f JOIN evict_vals e USING (seq) WHERE f.hit <> e.hit"
)
RULE_CHANGE_IMPACT_SQL = (
    "WITH a AS (" + WINDOW_VALUES + " SELECT seq, user_id, card_type FROM vals WHERE agg_value >= rule_amount),\n"
    "b AS (" + WINDOW_VALUES_CURRENT + " SELECT seq, user_id, card_type FROM vals WHERE agg_value >= rule_amount)\n"
    "SELECT coalesce(a.seq, b.seq) AS seq, coalesce(a.user_id, b.user_id) AS user_id,\n"
    "       coalesce(a.card_type, b.card_type) AS card_type, a.seq IS NOT NULL AS in_log, b.seq IS NOT NULL AS in_current\n"
    "FROM a FULL OUTER JOIN b ON a.seq = b.seq WHERE a.seq IS NULL OR b.seq IS NULL"
)
LIFECYCLE_RULES = """
valid_changes AS (
  SELECT * FROM rule_lifecycle
  WHERE card_type IS NOT NULL AND (action = 'REMOVE' OR (action = 'SET' AND amount IS NOT NULL AND isfinite(amount) AND duration >= 0))
)"""
SCORED_LIFECYCLE = """
scored AS (
  SELECT t.*, r.seq AS rule_seq, r.type AS window_type, r.amount::DOUBLE AS rule_amount, r.duration
  FROM valid_txns t ASOF JOIN valid_changes r ON t.card_type = r.card_type AND t.seq >= r.seq
  WHERE r.action = 'SET' AND (r.expires_at IS NULL OR r.expires_at > t.seq // 1000000)
)"""
RULE_REMOVAL_REPLAY_SQL = _with(LIFECYCLE_RULES, VALID_TXNS, SCORED_LIFECYCLE, PAIRS, STATS) + """
SELECT seq, id, user_id, card_type, window_type, agg_value, rule_amount FROM vals WHERE agg_value >= rule_amount
"""
RULE_CHANGE_WINDOW_OVERLAP_SQL = WINDOW_VALUES + """, numbered AS (
  SELECT *, lag(seq) OVER w AS before, lag(type) OVER w AS type0, lag(amount) OVER w AS amount0, lag(duration) OVER w AS duration0
  FROM valid_rules WINDOW w AS (PARTITION BY card_type ORDER BY seq)
), changed AS (
  SELECT card_type, seq FROM numbered
  WHERE before IS NOT NULL AND (type IS DISTINCT FROM type0 OR amount <> amount0 OR duration <> duration0)
), met AS (
  SELECT s.seq, count(*) AS changes FROM scored s JOIN changed c
    ON s.card_type = c.card_type AND c.seq <= s.seq AND c.seq // 1000000 BETWEEN s.created_at - s.duration AND s.created_at
  GROUP BY s.seq
)
SELECT s.seq, s.user_id, s.card_type, s.rule_seq, m.changes, count(*) AS window_rows,
       count(*) FILTER (WHERE h.window_type IS DISTINCT FROM s.window_type OR h.rule_amount <> s.rule_amount OR h.duration <> s.duration) AS other_rule_rows
FROM met m JOIN scored s USING (seq) JOIN pairs p ON p.t_seq = s.seq JOIN scored h ON h.seq = p.h_seq
GROUP BY ALL
"""
ALERTED_ACCOUNT_RINGS_SQL = WINDOW_VALUES.replace("WITH", "WITH RECURSIVE", 1) + """, paid AS (
  SELECT user_id AS a, receiver AS b FROM vals WHERE agg_value >= rule_amount AND receiver IS NOT NULL
), links AS (
  SELECT a, b FROM paid UNION SELECT b, a FROM paid
), reached AS (
  SELECT a AS account, a AS other FROM links
  UNION
  SELECT r.account, l.b FROM reached r JOIN links l ON l.a = r.other
), rings AS (
  SELECT account, min(other) AS ring, count(*) AS ring_accounts FROM reached GROUP BY account
)
SELECT account, ring, ring_accounts,
       (SELECT count(*) FROM paid WHERE a = account) AS alerts_paid, (SELECT count(*) FROM paid WHERE b = account) AS alerts_received
FROM rings
"""
RULE_LIMIT_DRIFT_SQL = WINDOW_VALUES_CURRENT + """, weeks AS (
  SELECT card_type, CAST(date_trunc('week', make_timestamp(seq)) AS DATE) AS week, count(*) AS scored,
         count(*) FILTER (WHERE agg_value >= rule_amount) AS alerts
  FROM vals GROUP BY ALL
)
SELECT w.card_type, w.week, w.scored, w.alerts, w.alerts / w.scored AS alert_share,
       w.alerts / w.scored - b.alerts / b.scored AS share_change
FROM weeks w LEFT JOIN weeks b ON b.card_type = w.card_type AND b.week = w.week - 7
"""
ALERT_COOLDOWN_IMPACT_SQL = WINDOW_VALUES + """, gaps AS (
  SELECT card_type, seq - lag(seq) OVER (PARTITION BY user_id, card_type ORDER BY seq) AS gap
  FROM vals WHERE agg_value >= rule_amount
)
SELECT card_type, c.cooldown_s, count(*) AS alerts,
       count(*) FILTER (WHERE gap <= c.cooldown_s::BIGINT * 1000000) AS suppressed
FROM gaps CROSS JOIN (SELECT unnest([60, 600, 3600, 86400])::BIGINT AS cooldown_s) c
GROUP BY card_type, c.cooldown_s
"""

DAILY_HISTORY_TOTALS_SQL = _with(VALID_RULES, VALID_TXNS, SCORED_LOG) + """
SELECT user_id, card_type, created_at - ((created_at % 3600) + 3600) % 3600 AS hour_start, count(*) AS txns,
       sum(floor(amount::DOUBLE)) + sum(amount::DOUBLE - floor(amount::DOUBLE)) AS total_amount, max(amount)::DOUBLE AS max_amount
FROM scored GROUP BY ALL
"""

LATE_ALERT_REVISION_SQL = WINDOW_VALUES + """, late AS (
  SELECT a.seq, b.amount::DOUBLE AS amount
  FROM scored a JOIN scored b
    ON a.user_id = b.user_id AND a.card_type = b.card_type AND b.seq > a.seq
   AND b.created_at >= a.created_at - a.duration AND b.created_at < a.created_at
), together AS (
  SELECT t_seq AS seq, h_amount AS amount, 0 AS is_late FROM pairs WHERE t_seq IN (SELECT seq FROM late)
  UNION ALL SELECT seq, amount, 1 FROM late
), final AS (
  SELECT seq, sum(is_late)::BIGINT AS late_rows, count(*) AS n, max(amount) AS m,
         sum(floor(amount)) + sum(amount - floor(amount)) AS s
  FROM together GROUP BY seq
), both_values AS (
  SELECT seq, user_id, card_type, late_rows, agg_value AS agg_arrival, rule_amount,
         CASE WHEN window_type = 'SUM' THEN s WHEN window_type = 'MAX' THEN greatest(m, 0.0) ELSE s / n END AS agg_final
  FROM vals JOIN final USING (seq)
)
SELECT seq, user_id, card_type, late_rows, agg_arrival, agg_final,
       agg_arrival >= rule_amount AS alert_arrival, agg_final >= rule_amount AS alert_final
FROM both_values WHERE agg_arrival >= rule_amount OR agg_final >= rule_amount
"""

PASS_THROUGH_PAYMENTS_SQL = """
WITH payments AS (
  SELECT seq, user_id, receiver, created_at, amount::DOUBLE AS amount FROM card_txns
  WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND isfinite(amount) AND amount > 0
    AND (receiver IS NULL OR receiver <> user_id)
)
SELECT p.seq, p.user_id AS payer, p.receiver AS account, p.amount AS amount_in, count(*) AS payments_on,
       sum(floor(o.amount)) + sum(o.amount - floor(o.amount)) AS paid_on
FROM payments p JOIN payments o ON o.user_id = p.receiver AND o.created_at BETWEEN p.created_at AND p.created_at + 3600
GROUP BY ALL HAVING paid_on >= amount_in
"""
