"""Reports and what-if analyses built on the replay.

Each takes the stored logs as DataFrames and returns a DataFrame; the replay
is computed once per report and reused inside it where the plan needs it
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.aggregates import extended_registry
from vigil.functions.scalars import arrival_day, widen, window_start
from vigil.operators.admission import SCORED_COLUMNS, scored_transactions, valid_transactions
from vigil.operators.alerts import threshold_violations
from vigil.operators.components import components
from vigil.operators.profiles import exact_sum, ranked_top
from vigil.operators.rules import attach_versions, first_equal_rules, latest_rules, lifecycle_versions, rule_changes, valid_rules
from vigil.operators.windows import running_max, window_pairs
from vigil.plans.replay import detect_alerts, scored_window_values, window_values
from vigil.session import materialize, save_table

SWEEP_MULTIPLIERS = [0.5, 0.75, 1.0, 1.25, 1.5, 2.0]
# Cool-down periods (seconds of arrival time) weighed by alert_cooldown_impact.
COOLDOWNS_S = [60, 600, 3600, 86400]


def alert_counts_by_card_day(txns: DataFrame, rules: DataFrame) -> DataFrame:
    """Daily alert volume per card type (arrival day, UTC) with users and amount."""
    alerts = threshold_violations(scored_window_values(txns, rules))
    return alerts.groupBy("card_type", arrival_day(F.col("seq")).alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("user_id").alias("users"),
        exact_sum(F.col("amount")).alias("total_amount"),
    )


def top_alerted_users(txns: DataFrame, rules: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` accounts with the most alerts, ties to the smaller user_id."""
    per_user = detect_alerts(txns, rules, now_s=0).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("card_type").alias("card_types")
    )
    top = ranked_top(per_user, [F.col("alerts").desc(), F.col("user_id")], k)
    return top.select("rank", "user_id", "alerts", "card_types")


def rule_backtest(txns: DataFrame, rules: DataFrame) -> DataFrame:
    """Per valid rule change: transactions it scored and alerts it raised while in force."""
    values = scored_window_values(txns, rules)
    per_rule = values.groupBy("rule_seq").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count(F.when(F.col("agg_value") >= F.col("rule_amount"), F.lit(1))).alias("alerts"),
    )
    return (
        valid_rules(rules)
        .select(F.col("seq").alias("rule_seq"), "card_type")
        .join(per_rule, "rule_seq", "left")
        .select(
            "rule_seq",
            "card_type",
            F.coalesce("scored", F.lit(0)).cast("long").alias("scored"),
            F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"),
        )
        .withColumn(
            "alert_share",
            F.when(F.col("scored") > 0, F.col("alerts") / F.col("scored")),
        )
    )


def limit_sweep(txns: DataFrame, rules: DataFrame, multipliers: list[float] | None = None) -> DataFrame:
    """Alerts per card type if each current limit were scaled by each multiplier."""
    multipliers = multipliers or SWEEP_MULTIPLIERS
    values = scored_window_values(txns, rules, rule_mode="current")
    grid = F.array(*[F.lit(float(m)) for m in multipliers])
    counted = (
        values.select("card_type", "agg_value", "rule_amount", F.explode(grid).alias("multiplier"))
        .groupBy("card_type", "multiplier")
        .agg(
            F.count(F.lit(1)).alias("scored"),
            F.count(F.when(F.col("agg_value") >= F.col("multiplier") * F.col("rule_amount"), F.lit(1))).alias("alerts"),
        )
    )
    cards = latest_rules(rules).select("card_type", F.explode(grid).alias("multiplier"))
    return cards.join(counted, ["card_type", "multiplier"], "left").select(
        "card_type",
        "multiplier",
        F.coalesce("scored", F.lit(0)).cast("long").alias("scored"),
        F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"),
    )


def descending_positions(df: DataFrame, group: str, value: str, partitions: int | None = None) -> DataFrame:
    """Add ``_pos``: 1-based position of each row in its group by descending ``value``.

    Ties are broken by seq.  The rows are range-partitioned by (group, value
    descending), so one large group spreads over many partitions; each
    partition ranks its own rows and adds the counts of the partitions holding
    the group's larger values, taken from a table with one row per
    (partition, group).  Spark samples the cuts between partitions, so the
    dealt rows are written once with their partition's number and both steps read those.
    """
    order = [F.col(group), F.col(value).desc(), F.col("seq")]
    dealt = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ordered = materialize(dealt.withColumn("_part", F.spark_partition_id()))
    counts = ordered.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(group, "_part").orderBy(F.col(value).desc(), F.col("seq"))
    return (
        ordered.withColumn("_local", F.row_number().over(local))
        .join(offsets, [group, "_part"])
        .withColumn("_pos", F.col("_local") + F.col("_offset"))
        .drop("_part", "_local", "_offset")
    )


def limit_calibration(txns: DataFrame, rules: DataFrame, target_share: float = 0.01) -> DataFrame:
    """Per card type, the limit that would alert on about ``target_share`` of scored rows.

    The k-th largest aggregate (k = max(1, floor(share * scored))), counting
    repeats, is exact.  An approximate quantile first bounds the candidates
    from below (card types whose bound keeps fewer than k rows fall back to all
    their rows), and the candidates are ranked by a range-partitioned sort, so
    no card type is sorted in one task.
    """
    values = materialize(
        scored_window_values(txns, rules, rule_mode="current").select("seq", "card_type", "agg_value", "rule_amount")
    )
    per_card = values.groupBy("card_type").agg(
        F.count(F.lit(1)).alias("scored"),
        F.max("rule_amount").alias("current_limit"),
        F.percentile_approx("agg_value", F.lit(max(0.0, 1.0 - 3 * target_share)), F.lit(1000)).alias("_bound"),
    ).withColumn("k", F.greatest(F.lit(1), F.floor(F.col("scored") * F.lit(target_share))).cast("long"))
    bounded = values.join(F.broadcast(per_card.select("card_type", "_bound")), "card_type").where(
        F.col("agg_value") >= F.col("_bound")
    )
    kept = bounded.groupBy("card_type").agg(F.count(F.lit(1)).alias("_kept"))
    per_card = materialize(
        per_card.join(kept, "card_type", "left").withColumn(
            "_bound", F.when(F.coalesce(F.col("_kept"), F.lit(0)) >= F.col("k"), F.col("_bound"))
        )
    )
    candidates = values.join(F.broadcast(per_card.select("card_type", "_bound", "k")), "card_type").where(
        F.col("_bound").isNull() | (F.col("agg_value") >= F.col("_bound"))
    )
    ranked = descending_positions(candidates, "card_type", "agg_value")
    limits = ranked.where(F.col("_pos") == F.col("k")).select("card_type", F.col("agg_value").alias("suggested_limit"))
    hits = candidates.join(F.broadcast(limits), "card_type").groupBy("card_type").agg(
        F.count(F.when(F.col("agg_value") >= F.col("suggested_limit"), F.lit(1))).alias("alerts_at_limit")
    )
    return (
        per_card.join(limits, "card_type")
        .join(hits, "card_type")
        .select("card_type", "scored", "suggested_limit", "alerts_at_limit", "current_limit")
    )


def alert_window_contents(txns: DataFrame, rules: DataFrame) -> DataFrame:
    """Each alert with every row of its window (its own row included)."""
    values = scored_window_values(txns, rules)
    alerting = threshold_violations(values).select("seq")
    pairs = window_pairs(scored_transactions(txns, rules), row_cols=["id"], wanted=alerting)
    return pairs.select(
        F.col("t_seq").alias("alert_seq"),
        F.col("h_seq").alias("row_seq"),
        F.col("h_id").alias("id"),
        widen(F.col("h_amount")).alias("amount"),
        F.col("h_created_at").alias("created_at"),
    )


def rule_change_impact(txns: DataFrame, rules: DataFrame) -> DataFrame:
    """Alerts that differ between the rule log replay and a replay under today's rules."""
    logged = threshold_violations(scored_window_values(txns, rules)).select(
        "seq", "user_id", "card_type", F.lit(True).alias("in_log")
    )
    current = threshold_violations(scored_window_values(txns, rules, rule_mode="current")).select(
        "seq", F.col("user_id").alias("_u"), F.col("card_type").alias("_c"), F.lit(True).alias("in_current")
    )
    both = logged.join(current, "seq", "full_outer")
    return both.where(F.col("in_log").isNull() | F.col("in_current").isNull()).select(
        "seq",
        F.coalesce("user_id", "_u").alias("user_id"),
        F.coalesce("card_type", "_c").alias("card_type"),
        F.coalesce("in_log", F.lit(False)).alias("in_log"),
        F.coalesce("in_current", F.lit(False)).alias("in_current"),
    )


def retention_mode_diff(txns: DataFrame, rules: DataFrame) -> DataFrame:
    """Transactions that alert under one retention mode but not the other."""
    # The second replay carries the values of the first along, so they need not be joined.
    scored = scored_transactions(txns, rules).drop("id", "rule_seq")
    full = window_values(scored).select(*scored.columns, F.col("agg_value").alias("agg_full"))
    both = window_values(full, retention="evict").withColumnRenamed("agg_value", "agg_evict")
    alerts = {f"in_{mode}": F.col(f"agg_{mode}") >= F.col("rule_amount") for mode in ("full", "evict")}
    return both.withColumns(alerts).where("in_full <> in_evict").select("seq", "in_full", "in_evict", "agg_full", "agg_evict")


def late_transactions(txns: DataFrame, rules: DataFrame) -> DataFrame:
    """Scored transactions older than the newest earlier-arrived row of their key."""
    values = scored_window_values(txns, rules)
    marked = running_max(values, F.col("created_at"), "_seen_before")
    return marked.where(F.col("created_at") < F.col("_seen_before")).select(
        "seq", (F.col("_seen_before") - F.col("created_at")).alias("lateness"), "agg_value"
    )


def sampled_alerts(txns: DataFrame, rules: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of the alerts for manual review.

    Each alert is kept by a hash of its seq and the seed, so the same seed and
    input give the same sample however the data is partitioned.
    """
    alerts = detect_alerts(txns, rules)
    draw = F.abs(F.xxhash64(F.col("seq"), F.lit(seed))) % F.lit(1_000_000)
    return alerts.where(draw < F.lit(int(round(fraction * 1_000_000))))


def custom_window_aggregate(txns: DataFrame, rules: DataFrame, registry=None) -> DataFrame:
    """Alerts when rules may also select registered aggregates (COUNT, MEDIAN by default)."""
    values = scored_window_values(txns, rules, registry=registry or extended_registry())
    return threshold_violations(values).select(
        "seq", F.col("rule_type").alias("window_type"), "agg_value", "rule_amount"
    )


def alert_cooldown_impact(txns: DataFrame, rules: DataFrame, cooldowns_s: list[int] | None = None) -> DataFrame:
    """Per card type and cool-down: alerts, and how many arrive within the cool-down of the key's previous alert.

    The job alerts on every violating transaction.  An alert counts as
    suppressible under cool-down C when the previous alert of the same
    (user_id, card_type) arrived at most C seconds earlier.  The previous
    alert comes from a running maximum of alert arrivals split by arrival hour,
    so a hot key is not gathered into one task.
    """
    cooldowns_s = cooldowns_s or COOLDOWNS_S
    alerts = threshold_violations(scored_window_values(txns, rules)).select("seq", "user_id", "card_type")
    marked = running_max(alerts, F.col("seq"), "_previous")
    gap = F.col("seq") - F.col("_previous")
    grid = F.array(*[F.lit(int(c)).cast("long") for c in cooldowns_s])
    return (
        marked.select("card_type", gap.alias("_gap"), F.explode(grid).alias("cooldown_s"))
        .groupBy("card_type", "cooldown_s")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.count(F.when(F.col("_gap") <= F.col("cooldown_s") * F.lit(1_000_000), F.lit(1))).alias("suppressed"),
        )
    )


def rule_limit_drift(txns: DataFrame, rules: DataFrame) -> DataFrame:
    """Per card type and calendar week: the share of transactions that alert, and its change from the week before.

    The latest rules apply to the whole log, so a share moves only because payments do: a limit that ages shows
    as a share that keeps rising or falling. Weeks begin on Monday (UTC); the change is null after a week without transactions.
    """
    week = F.to_date(F.date_trunc("week", F.timestamp_micros("seq"))).alias("week")
    alerts = F.count_if(F.col("agg_value") >= F.col("rule_amount"))
    shares = (
        scored_window_values(txns, rules, rule_mode="current").groupBy("card_type", week)
        .agg(F.count(F.lit(1)).alias("scored"), alerts.alias("alerts"))
        .withColumn("alert_share", F.col("alerts") / F.col("scored"))
    )
    # One row per week of a card type.
    before = Window.partitionBy("card_type").orderBy("week")
    follows = F.date_diff("week", F.lag("week").over(before)) == 7
    return shares.withColumn("share_change", F.when(follows, F.col("alert_share") - F.lag("alert_share").over(before)))


def hot_key_window_cost(txns: DataFrame, rules: DataFrame) -> DataFrame:
    """Per (user_id, card_type): scored transactions and the rows in their windows, the work that scoring by pairs would take."""
    values = scored_window_values(txns, rules)
    pairs = F.sum("window_rows").cast("long")
    return values.groupBy("user_id", "card_type").agg(
        F.count(F.lit(1)).alias("scored"),
        pairs.alias("window_pairs"),
        (pairs / F.count(F.lit(1))).alias("pairs_per_txn"),
        F.max("window_rows").cast("long").alias("max_window_rows"),
    )


def without_redeliveries(txns: DataFrame) -> DataFrame:
    """The log without rows that repeat an earlier row's id and content; rows without an id are never copies."""
    content = ["id", "user_id", "receiver", "amount", "created_at", "card_type"]
    first = F.min("seq").over(Window.partitionBy(*content))
    with_id = txns.where(F.col("id").isNotNull()).withColumn("_first", first).where(F.col("seq") == F.col("_first")).drop("_first")
    return with_id.unionByName(txns.where(F.col("id").isNull()))


def redelivery_alert_impact(txns: DataFrame, rules: DataFrame) -> DataFrame:
    """Alerts that exist, or are missing, only because re-delivered transactions count again."""
    hit = F.col("agg_value") >= F.col("rule_amount")
    every = scored_window_values(txns, rules).select("seq", "user_id", "card_type", F.col("agg_value").alias("agg_all"), hit.alias("in_all"))
    once = scored_window_values(without_redeliveries(txns), rules).select(
        "seq", F.col("agg_value").alias("agg_once"), hit.alias("in_once"), F.lit(False).alias("is_copy")
    )
    compared = every.join(once, "seq", "left").withColumns(
        {"is_copy": F.coalesce("is_copy", F.lit(True)), "in_once": F.coalesce("in_once", F.lit(False))}
    )
    return compared.where(F.col("in_all") != F.col("in_once")).select(
        "seq", "user_id", "card_type", "is_copy", "in_all", "in_once", "agg_all", "agg_once"
    )


def alert_cases(txns: DataFrame, rules: DataFrame, gap_us: int = 3_600_000_000) -> DataFrame:
    """Gather each account's alerts into cases that end when no alert follows within ``gap_us`` microseconds.

    The previous alert and the alert that opened the case come from running
    maxima split by arrival hour, so a busy account is not gathered into one task.
    """
    alerts = materialize(threshold_violations(scored_window_values(txns, rules)).select("seq", "user_id", "card_type", "amount"))
    marked = running_max(alerts, F.col("seq"), "_previous", keys=["user_id"])
    opens = F.col("_previous").isNull() | (F.col("seq") - F.col("_previous") > F.lit(gap_us))
    opened = materialize(marked.withColumn("_opening", F.when(opens, F.col("seq"))))
    cases = running_max(opened, F.col("_opening"), "_case", keys=["user_id"])
    return cases.groupBy("user_id", F.coalesce("_opening", "_case").alias("first_seq")).agg(
        F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("card_type").alias("card_types"),
        exact_sum(F.col("amount")).alias("total_amount"),
    )


def rule_removal_replay(txns: DataFrame, changes: DataFrame) -> DataFrame:
    """Alerts of the transaction log under a rule log in which rules are also withdrawn or expire.

    A transaction that arrives while its card type has no rule is neither scored nor
    counted later; one admitted before a removal still counts under later rules.
    """
    scored = attach_versions(valid_transactions(txns), lifecycle_versions(changes)).select(*SCORED_COLUMNS)
    return threshold_violations(window_values(scored)).select(
        "seq", "id", "user_id", "card_type", F.col("rule_type").alias("window_type"), "agg_value", "rule_amount"
    )


def rule_change_window_overlap(txns: DataFrame, rules: DataFrame) -> DataFrame:
    """Transactions whose card type's rule changed inside their own window, with the window rows scored under other terms.

    A window's rows under equal terms are counted like any window, with the
    terms in place of the card type, so that a busy key costs no pairs here either.
    """
    scored = materialize(scored_transactions(txns, rules).join(first_equal_rules(rules), "rule_seq"))
    changed = rule_changes(rules).select(F.col("card_type").alias("_card"), F.col("seq").alias("_changed"))
    second = F.floor(F.col("_changed") / F.lit(1_000_000))
    met = scored.join(
        changed,
        (F.col("card_type") == F.col("_card")) & (F.col("_changed") <= F.col("seq"))
        & (second >= window_start(F.col("created_at"), F.col("duration"))) & (second <= F.col("created_at")),
    )
    changes = materialize(met.groupBy("seq").agg(F.count(F.lit(1)).alias("changes")))
    every = window_values(scored).select("seq", "user_id", "card_type", "rule_seq", "window_rows")
    equal = window_values(scored.withColumn("card_type", F.col("terms"))).select("seq", F.col("window_rows").alias("_equal"))
    return every.join(changes, "seq").join(equal, "seq").select(
        "seq", "user_id", "card_type", "rule_seq", "changes", "window_rows", (F.col("window_rows") - F.col("_equal")).alias("other_rule_rows")
    )


def alerted_account_rings(txns: DataFrame, rules: DataFrame) -> DataFrame:
    """Accounts that alerting payments connect, directly or through others, with the size of their ring.

    Alerts without a receiver are left out. Every account is named by the
    smallest account of its ring.
    """
    values = window_values(scored_transactions(txns, rules, extra_columns=["receiver"]))
    payments = threshold_violations(values).where(F.col("receiver").isNotNull()).groupBy("user_id", "receiver").agg(F.count(F.lit(1)).alias("alerts"))
    payments = save_table(payments, "alerted-payments")
    none = F.lit(0).cast("long")
    sides = payments.select(F.col("user_id").alias("account"), F.col("alerts").alias("paid"), none.alias("received")).unionByName(
        payments.select(F.col("receiver").alias("account"), none.alias("paid"), F.col("alerts").alias("received"))
    )
    accounts = sides.groupBy("account").agg(F.sum("paid").alias("alerts_paid"), F.sum("received").alias("alerts_received"))
    roots = components(payments.select(F.col("user_id").alias("a"), F.col("receiver").alias("b")))
    placed = save_table(
        accounts.join(roots, accounts["account"] == roots["node"], "left").select(
            "account", F.coalesce("root", "account").alias("ring"), "alerts_paid", "alerts_received"
        ),
        "alerted-accounts",
    )
    sizes = placed.groupBy("ring").agg(F.count(F.lit(1)).alias("ring_accounts"))
    return placed.join(sizes, "ring").select("account", "ring", "ring_accounts", "alerts_paid", "alerts_received")
