"""Rule log operators: validation, versions, current rules and rule lookup.

The rule log is small and does not grow with the transaction volume, but the
lookups still check its size before broadcasting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.scalars import is_finite, widen

# Largest rule-version table sent whole to every task; beyond it the lookup
# falls back to a shuffled range join on card_type.
BROADCAST_RULE_LIMIT = 100_000


def is_valid_rule() -> F.Column:
    """A rule applies only with a card type, a finite limit and a duration >= 0."""
    return (
        F.col("card_type").isNotNull()
        & is_finite(F.col("amount"))
        & F.col("duration").isNotNull()
        & (F.col("duration") >= 0)
    )


def valid_rules(rules: DataFrame) -> DataFrame:
    """Rule changes that can apply.  A null or unknown type is still valid."""
    return rules.where(is_valid_rule())


def rejected_rules(rules: DataFrame) -> DataFrame:
    """Rule changes that cannot apply, with the first failing reason."""
    reason = (
        F.when(F.col("card_type").isNull(), "null_card_type")
        .when(F.col("amount").isNull(), "null_amount")
        .when(~is_finite(F.col("amount")), "nonfinite_amount")
        .when(F.col("duration").isNull(), "null_duration")
        .when(F.col("duration") < 0, "negative_duration")
    )
    return rules.select("seq", reason.alias("reason")).where(F.col("reason").isNotNull())


def rule_versions(rules: DataFrame) -> DataFrame:
    """Validity interval ``[valid_from, valid_to)`` of every valid rule change.

    ``valid_to`` is the next valid change of the same card type, null for the
    rule still in force.  The window runs over the small rule log only.
    """
    by_card = Window.partitionBy("card_type").orderBy("seq")
    return valid_rules(rules).select(
        F.col("seq").alias("valid_from"),
        F.lead("seq").over(by_card).alias("valid_to"),
        "card_type",
        "type",
        "amount",
        "duration",
    )


def lifecycle_versions(changes: DataFrame) -> DataFrame:
    """Validity intervals under a log in which rules are also withdrawn (``REMOVE``) or expire.

    A rule ends at the next valid change of its card type or when it expires,
    whichever comes first, so no earlier rule comes back.  Rules that had expired
    before they arrived get an empty interval.  Other actions change nothing.
    """
    removal = F.coalesce((F.col("action") == "REMOVE") & F.col("card_type").isNotNull(), F.lit(False))
    setting = F.coalesce((F.col("action") == "SET") & is_valid_rule(), F.lit(False))
    next_change = F.lead("seq").over(Window.partitionBy("card_type").orderBy("seq"))
    latest_second = (1 << 63) // 1_000_000 - 1
    expiry = F.least(F.greatest("expires_at", F.lit(0)), F.lit(latest_second)) * F.lit(1_000_000)
    # least and greatest skip nulls, so a rule without an expiry needs its own case.
    ends = F.least(next_change, F.when(F.col("expires_at").isNotNull(), expiry))
    return (
        changes.where(removal | setting)
        .select("action", F.col("seq").alias("valid_from"), ends.alias("valid_to"), "card_type", "type", "amount", "duration")
        .where(F.col("action") == "SET")
        .drop("action")
    )


def broker_versions(rules: DataFrame) -> DataFrame:
    """Validity intervals in broker time (``record_ts``) of decoded rule records.

    At any time the record with the greatest seq so far applies.  Broker times
    may tie or run backwards, so a record that an earlier time outranks never applies.
    """
    by_time = rules.groupBy("card_type", "record_ts").agg(F.max_by(F.struct("seq", "type", "amount", "duration"), "seq").alias("r"))
    in_time = Window.partitionBy("card_type").orderBy("record_ts")
    best = F.max("r.seq").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    ruling = by_time.withColumn("_best", best).where(F.col("_best").isNull() | (F.col("r.seq") > F.col("_best")))
    return ruling.select(
        F.col("record_ts").alias("valid_from"), F.lead("record_ts").over(in_time).alias("valid_to"),
        "card_type", "r.type", "r.amount", "r.duration",
    )


def rule_changes(rules: DataFrame) -> DataFrame:
    """Valid rules that differ from the previous one of their card type: card_type and seq."""
    before = Window.partitionBy("card_type").orderBy("seq")
    terms = F.struct("type", "amount", "duration")
    return _maybe_broadcast(
        valid_rules(rules)
        .select("card_type", "seq", terms.alias("terms"), F.lag(terms).over(before).alias("previous"))
        .where(F.col("previous").isNotNull() & ~F.col("terms").eqNullSafe(F.col("previous")))
        .select("card_type", "seq")
    )


def first_equal_rules(rules: DataFrame) -> DataFrame:
    """rule_seq of every valid rule and ``terms``, the seq of the first rule of its card type with the same terms."""
    same = Window.partitionBy("card_type", "type", "amount", "duration")
    return _maybe_broadcast(valid_rules(rules).select(F.col("seq").alias("rule_seq"), F.min("seq").over(same).alias("terms")))


def latest_rules(rules: DataFrame) -> DataFrame:
    """The newest valid rule per card type, whatever its aggregate type."""
    newest = F.max_by(F.struct("seq", "type", "amount", "duration"), "seq")
    return (
        valid_rules(rules)
        .groupBy("card_type")
        .agg(newest.alias("r"))
        .select("r.seq", "r.type", "r.amount", "r.duration", "card_type")
    )


def _small_enough(df: DataFrame, limit: int) -> bool:
    return df.limit(limit + 1).count() <= limit


def _maybe_broadcast(df: DataFrame, limit: int = BROADCAST_RULE_LIMIT) -> DataFrame:
    """Broadcast hint only when the table is proven to hold at most ``limit`` rows."""
    return F.broadcast(df) if _small_enough(df, limit) else df


def rule_broadcast_join(txns: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach the current rule of each transaction's card type (inner, many to one)."""
    current = latest_rules(rules).select(
        "card_type",
        F.col("type").alias("rule_type"),
        widen(F.col("amount")).alias("rule_amount"),
        "duration",
    )
    return txns.join(_maybe_broadcast(current), on="card_type", how="inner").select(
        *txns.columns, "rule_type", "rule_amount", "duration"
    )


def first_rules(rules: DataFrame) -> DataFrame:
    """card_type and the seq of its first valid rule."""
    return _maybe_broadcast(valid_rules(rules).groupBy("card_type").agg(F.min("seq").alias("first_rule")))


def attach_rule_asof(txns: DataFrame, rules: DataFrame) -> DataFrame:
    """Give each transaction the valid rule of its card type with greatest seq <= its seq.

    Transactions without a rule are dropped.  Rule columns: rule_seq, rule_type,
    rule_amount (double), duration.
    """
    return attach_versions(txns, rule_versions(rules))


def attach_versions(txns: DataFrame, versions: DataFrame, at: str = "seq") -> DataFrame:
    """Give each transaction the version of its card type whose ``[valid_from, valid_to)`` holds its ``at``.

    An equi-join on card_type plus the interval; transactions outside all
    versions are dropped.
    """
    versions = versions.select(
        F.col("card_type").alias("_rule_card"),
        F.col("valid_from").alias("rule_seq"),
        F.col("valid_to").alias("_rule_to"),
        F.col("type").alias("rule_type"),
        widen(F.col("amount")).alias("rule_amount"),
        "duration",
    )
    versions = _maybe_broadcast(versions)
    cond = (
        (F.col("card_type") == F.col("_rule_card"))
        & (F.col(at) >= F.col("rule_seq"))
        & (F.col("_rule_to").isNull() | (F.col(at) < F.col("_rule_to")))
    )
    return txns.join(versions, cond, "inner").drop("_rule_card", "_rule_to")


def attach_fixed_rule(txns: DataFrame, rules: DataFrame) -> DataFrame:
    """Give every transaction the latest valid rule of its card type, whenever it arrived."""
    current = latest_rules(rules).select(
        F.col("card_type").alias("_rule_card"),
        F.col("seq").alias("rule_seq"),
        F.col("type").alias("rule_type"),
        widen(F.col("amount")).alias("rule_amount"),
        "duration",
    )
    current = _maybe_broadcast(current)
    return txns.join(current, F.col("card_type") == F.col("_rule_card"), "inner").drop("_rule_card")


def rule_asof_join(txns: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule in force at each transaction's arrival (only transactions that have one)."""
    return attach_rule_asof(txns.where(F.col("card_type").isNotNull()), rules).select(
        "seq", "rule_seq", "rule_type", "rule_amount", "duration"
    )


def merge_current_rules(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Upsert a batch of rule changes into the current rule table.

    ``current`` holds card_type, type, amount, duration, version_seq and
    versions; invalid changes never replace a rule.  The merge is keyed by
    card_type, so merging the log in any split and any order gives the same
    table.
    """
    batch = (
        valid_rules(changes)
        .groupBy("card_type")
        .agg(
            F.max_by(F.struct("type", "amount", "duration"), "seq").alias("r"),
            F.max("seq").alias("version_seq"),
            F.count(F.lit(1)).alias("versions"),
        )
        .select("card_type", "r.type", "r.amount", "r.duration", "version_seq", "versions")
    )
    if current is None:
        return batch
    both = current.select(*batch.columns).unionByName(batch)
    return both.groupBy("card_type").agg(
        F.max_by(F.struct("type", "amount", "duration"), "version_seq").alias("r"),
        F.max("version_seq").alias("version_seq"),
        F.sum("versions").alias("versions"),
    ).select("card_type", "r.type", "r.amount", "r.duration", "version_seq", "versions")
