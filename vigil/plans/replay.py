"""Replay of the monitoring job over stored transaction and rule logs.

``detect_alerts`` is the whole computation: look up each transaction's rule,
aggregate its trailing window, test the limit and shape the alert.  Retention
``"full"`` never evicts history; ``"evict"`` drops history the way the
streaming job's event-time timers do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.aggregates import AggregateRegistry, default_registry
from vigil.operators.accounts import windows_by_account
from vigil.operators.admission import scored_transactions
from vigil.operators.alerts import alert_rows, threshold_violations, with_agg_value
from vigil.operators.eviction import eviction_marks, retained_in_window
from vigil.functions.scalars import amount_fraction, amount_whole, widen, window_start
from vigil.operators.ranges import HOT_BUCKET_ROWS, band_pairs, hot_keys, windows_by_piece
from vigil.operators.windows import ARRIVAL_CHUNK_US, KEY, window_pairs, window_stats, with_band
from vigil.session import materialize
from vigil.sources.tables import read_card_rules, read_card_txns

RETENTION_MODES = ("full", "evict")


def scored_window_values(
    txns: DataFrame,
    rules: DataFrame,
    retention: str = "full",
    rule_mode: str = "log",
    registry: AggregateRegistry | None = None,
    method: str = "auto",
    hot_bucket_rows: int = HOT_BUCKET_ROWS,
    seq_range: tuple[int, int] | None = None,
) -> DataFrame:
    """``window_values`` of the transactions that have a rule in the rule log."""
    scored = scored_transactions(txns, rules, rule_mode=rule_mode)
    return window_values(scored, retention, registry, method, hot_bucket_rows, seq_range)


def window_values(
    scored: DataFrame,
    retention: str = "full",
    registry: AggregateRegistry | None = None,
    method: str = "auto",
    hot_bucket_rows: int = HOT_BUCKET_ROWS,
    seq_range: tuple[int, int] | None = None,
    chunk: int = ARRIVAL_CHUNK_US,
) -> DataFrame:
    """Every scored transaction with its window statistics and ``agg_value``.

    ``scored`` holds the transactions with their rule attached; columns beyond
    those of ``scored_transactions`` pass through.  ``chunk`` is the length of
    seq by which busy keys are split.

    Window statistics: window_rows, window_sum, window_avg, window_max,
    window_min, window_first.  With ``seq_range`` (first arrival, end), only
    transactions of those arrivals are returned; all rows stay in the windows.

    ``method="ranges"`` is the linear plan of ``vigil.operators.ranges``;
    ``"pairs"`` looks at every transaction's window rows, account by account,
    whose cost grows with the rows per window.  ``"auto"`` splits keys by
    density: keys with more than ``hot_bucket_rows`` rows in one window-length
    bucket take the range plan, the others the pair plan.  Windows never span
    keys, so the two halves are independent and the result is exact either
    way.
    """
    if retention not in RETENTION_MODES:
        raise ValueError(f"retention must be one of {RETENTION_MODES}")
    registry = registry or default_registry()
    scored = materialize(scored)
    if method == "pairs":
        return with_agg_value(_pair_window_stats(scored, retention, registry, seq_range), registry)
    if method == "ranges":
        return with_agg_value(range_window_stats(scored, retention, registry, seq_range, chunk), registry)
    if method != "auto":
        raise ValueError(f"unknown method {method!r}")
    hot, count = hot_keys(with_band(scored), hot_bucket_rows)
    if count == 0:
        return with_agg_value(_pair_window_stats(scored, retention, registry, seq_range), registry)
    hot_rows = scored.join(hot, KEY, "left_semi")
    cold_rows = scored.join(hot, KEY, "left_anti")
    stats = _pair_window_stats(cold_rows, retention, registry, seq_range).unionByName(
        range_window_stats(hot_rows, retention, registry, seq_range, chunk), allowMissingColumns=True
    )
    return with_agg_value(stats, registry)


def _arrived_in(seq: str, seq_range: tuple[int, int] | None) -> Column:
    if seq_range is None:
        return F.lit(True)
    return (F.col(seq) >= F.lit(seq_range[0])) & (F.col(seq) < F.lit(seq_range[1]))


def _named_stats(found: DataFrame, columns: list[str]) -> DataFrame:
    """The totals of the windows that begin at ``_start``, under the names of window statistics."""
    return found.select(
        *columns,
        F.col("_start_n").alias("window_rows"),
        (F.col("_start_whole") + F.col("_start_fraction")).alias("window_sum"),
        *[F.col(f"_start_{c}").alias(f"window_{c}") for c in ("max", "min", "first")],
    ).withColumn("window_avg", F.col("window_sum") / F.col("window_rows"))


def _pair_window_stats(
    scored: DataFrame, retention: str, registry: AggregateRegistry, seq_range: tuple[int, int] | None
) -> DataFrame:
    if not registry.row_aggregate_items():
        start = window_start(F.col("created_at"), F.col("duration"))
        found = windows_by_account(scored.withColumn("_start", start), ["_start"], evict=retention == "evict")
        return _named_stats(found.where(_arrived_in("seq", seq_range)), scored.columns)
    if retention == "evict":
        marked = eviction_marks(scored)
        pairs = window_pairs(
            marked,
            probe_cols=["rule_type", "cut_before", "epoch"],
            row_cols=["late", "expiry_seq", "epoch"],
        ).where(retained_in_window())
    else:
        pairs = window_pairs(scored, probe_cols=["rule_type"])
    pairs = pairs.where(_arrived_in("t_seq", seq_range))
    extra = registry.row_aggregates(pairs["t_rule_type"], pairs["h_amount"])
    return window_stats(scored.where(_arrived_in("seq", seq_range)), pairs=pairs, extra_aggs=extra)


def range_window_stats(
    scored: DataFrame,
    retention: str,
    registry: AggregateRegistry,
    seq_range: tuple[int, int] | None = None,
    chunk: int = ARRIVAL_CHUNK_US,
) -> DataFrame:
    """Window statistics of every scored transaction, with the arrivals of each key cut into pieces.

    Full retention: one range ``[created_at - duration, created_at]`` per
    transaction over all admitted rows.  Evict retention: rows that are not
    late use, within their epoch, the range narrowed to start at the largest cutoff of earlier
    arrivals; the rare late rows are paired explicitly and kept while the
    probe arrives no later than their expiry.
    """
    banded = with_band(scored)
    start = window_start(F.col("created_at"), F.col("duration"))
    keys, lo, counted = KEY, start, F.lit(True)
    if retention == "evict":
        banded = materialize(eviction_marks(banded))
        keys, counted = [*KEY, "epoch"], ~F.col("late")
        lo = F.greatest(start, F.coalesce(F.col("cut_before"), start))
    asked = _arrived_in("seq", seq_range)
    found = windows_by_piece(banded.withColumn("_start", lo), ["_start"], keys, counted, asked, chunk_us=chunk)
    probes = banded.where(asked).select(
        *keys,
        F.col("seq").alias("probe_id"),
        F.col("seq").alias("t_seq"),
        lo.alias("lo"),
        F.col("created_at").alias("hi"),
        "band",
        "rule_type",
        start.alias("_full_lo"),
    )
    if retention == "evict":
        found = _add_late_rows(found, probes.withColumn("lo", F.col("_full_lo")), banded.where(F.col("late")))
    out = _named_stats(found, scored.columns)
    for agg in registry.row_aggregate_items():
        out = out.join(_row_aggregate(banded, banded.where(counted), probes, retention, agg, keys), "seq", "left")
    return out


def _add_late_rows(found: DataFrame, probes: DataFrame, late_rows: DataFrame) -> DataFrame:
    pairs = band_pairs(probes, late_rows, row_cols=["expiry_seq"]).where(
        F.col("h_expiry_seq").isNull() | (F.col("t_seq") <= F.col("h_expiry_seq"))
    )
    late = pairs.groupBy(F.col("probe_id").alias("seq")).agg(
        F.count(F.lit(1)).alias("_ln"),
        F.sum(amount_whole(F.col("h_amount"))).alias("_lwhole"),
        F.sum(amount_fraction(F.col("h_amount"))).alias("_lfraction"),
        F.max(widen(F.col("h_amount"))).alias("_lmax"),
        F.min(widen(F.col("h_amount"))).alias("_lmin"),
        F.min("h_created_at").alias("_lfirst"),
    )
    # A late transaction's own narrowed range is empty, so it may have late rows only.
    both = {f"_start_{c}": F.col(f"_start_{c}") + F.coalesce(f"_l{c}", F.lit(0)) for c in ("n", "whole", "fraction")}
    both |= {f"_start_{c}": pick(f"_start_{c}", f"_l{c}") for c, pick in (("max", F.greatest), ("min", F.least), ("first", F.least))}
    return found.join(late, "seq", "left").withColumns(both)


def _row_aggregate(banded: DataFrame, rows: DataFrame, probes: DataFrame, retention: str, agg, keys: list[str]) -> DataFrame:
    """An aggregate over the window's amounts, for probes whose rule selects it (pairs needed)."""
    chosen = probes.where(F.col("rule_type") == F.lit(agg.name))
    pairs = band_pairs(chosen, rows, keys).select("probe_id", "h_amount")
    if retention == "evict":
        full = chosen.withColumn("lo", F.col("_full_lo"))
        late = band_pairs(full, banded.where(F.col("late")), row_cols=["expiry_seq"]).where(
            F.col("h_expiry_seq").isNull() | (F.col("t_seq") <= F.col("h_expiry_seq"))
        )
        pairs = pairs.unionByName(late.select("probe_id", "h_amount"))
    return pairs.groupBy(F.col("probe_id").alias("seq")).agg(
        agg.over_rows(widen(F.col("h_amount"))).alias(agg.column_name())
    )


def detect_alerts(
    txns: DataFrame,
    rules: DataFrame,
    retention: str = "full",
    now_s: int | None = None,
    rule_mode: str = "log",
    registry: AggregateRegistry | None = None,
    method: str = "auto",
) -> DataFrame:
    """Alerts of a replay: one row per scored transaction whose aggregate reaches its limit."""
    values = scored_window_values(
        txns, rules, retention=retention, rule_mode=rule_mode, registry=registry, method=method
    )
    return alert_rows(threshold_violations(values), now_s=now_s)


def run_detect_alerts(
    spark: SparkSession,
    txns_path: str,
    rules_path: str,
    output_path: str | None = None,
    retention: str = "full",
    now_s: int | None = None,
    rule_mode: str = "log",
) -> DataFrame:
    """Job entry point: read both logs, replay, and optionally write the alerts.

    The alerts are written as a Parquet table at ``output_path`` (replacing
    what was there) and returned as a DataFrame reading that table, so
    downstream steps do not recompute the replay.
    """
    alerts = detect_alerts(
        read_card_txns(spark, txns_path),
        read_card_rules(spark, rules_path),
        retention=retention,
        now_s=now_s,
        rule_mode=rule_mode,
    )
    if output_path is None:
        return alerts
    alerts.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


# Check SQL (DuckDB, tables as views named card_txns and card_rules) stating
# what detect_alerts returns with full retention: as-of rule lookup, the band
# self-join for the window, the exact sum (whole plus fractional parts), and the
# limit test.  The clock is the engine's current time.
DETECT_ALERTS_SQL = """
WITH rules AS (
  SELECT * FROM card_rules
  WHERE card_type IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)
    AND duration IS NOT NULL AND duration >= 0
), txns AS (
  SELECT * FROM card_txns
  WHERE user_id IS NOT NULL AND card_type IS NOT NULL AND created_at IS NOT NULL
    AND amount IS NOT NULL AND isfinite(amount)
), scored AS (
  SELECT t.*, r.type AS window_type, r.amount::DOUBLE AS rule_amount, r.duration
  FROM txns t ASOF JOIN rules r ON t.card_type = r.card_type AND t.seq >= r.seq
), win AS (
  SELECT a.seq, count(*) AS n,
         sum(floor(b.amount::DOUBLE)) + sum(b.amount::DOUBLE - floor(b.amount::DOUBLE)) AS s,
         max(b.amount::DOUBLE) AS m
  FROM scored a JOIN scored b
    ON a.user_id = b.user_id AND a.card_type = b.card_type AND b.seq <= a.seq
   AND b.created_at BETWEEN a.created_at - a.duration AND a.created_at
  GROUP BY a.seq
), val AS (
  SELECT s.*, CASE WHEN s.window_type = 'SUM' THEN w.s
                   WHEN s.window_type = 'MAX' THEN greatest(w.m, 0.0)
                   ELSE w.s / w.n END AS agg_value
  FROM scored s JOIN win w USING (seq)
)
SELECT seq, id, user_id, card_type, window_type, agg_value, rule_amount,
       'Rule violated! ' || agg_value::VARCHAR || ' is greater than limit ' || rule_amount::VARCHAR AS message,
       CAST(epoch(current_timestamp) AS BIGINT) AS alerted_at
FROM val WHERE agg_value >= rule_amount
"""


# Check SQL for detect_alerts with evict retention: a window row b is
# dropped for transaction a when some admitted c of the key arriving in
# [b, a) has a cutoff (created_at - duration) above b's event time.
DETECT_ALERTS_EVICT_SQL = DETECT_ALERTS_SQL.replace(
    "   AND b.created_at BETWEEN a.created_at - a.duration AND a.created_at\n",
    "   AND b.created_at BETWEEN a.created_at - a.duration AND a.created_at\n"
    "   AND NOT EXISTS (SELECT 1 FROM scored c\n"
    "                   WHERE c.user_id = a.user_id AND c.card_type = a.card_type\n"
    "                     AND c.seq >= b.seq AND c.seq < a.seq\n"
    "                     AND b.created_at < c.created_at - c.duration)\n",
)
