"""Trailing event-time windows per (user_id, card_type).

The window of a scored transaction ``t`` holds every admitted row ``h`` of
the same account and card type that arrived no later than ``t`` (``h.seq <=
t.seq``) and whose event time lies in ``[t.created_at - duration,
t.created_at]``, both ends included; ``duration`` comes from ``t``'s own rule.

Arrival order and event order disagree (late, re-delivered and future-dated
rows), and the duration is data, so a plain ``rangeBetween`` frame cannot
express the window.  The exact plan is a band join:

* each row ``h`` lands in one event-time bucket ``floor(created_at / band)``,
  where ``band`` is the longest rule duration of its card type;
* each probe ``t`` explodes to the (at most two) buckets its window touches;
* the equi-join on (user_id, card_type, bucket) is followed by the arrival
  and event-time band conditions.

Buckets split a hot account into one join partition per band length, and AQE's
skew-join handling splits a bucket that is still too large.  The aggregate
step groups pairs by the probe; its partial aggregation collapses each probe's
pairs to at most two rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.scalars import amount_fraction, amount_whole, widen, window_start

KEY = ["user_id", "card_type"]

# Arrival chunk (one hour of arrival time) used to split running maxima of a
# hot key across tasks.
ARRIVAL_CHUNK_US = 3_600 * 1_000_000


def with_band(scored: DataFrame) -> DataFrame:
    """Add ``band``: the event-time bucket width of each row's card type.

    It is the longest duration among the card type's rules seen in the input
    (at least one second), so a window never spans more than two buckets.
    The per-card-type table has one row per ruled card type, a size bounded by
    the rule log.
    """
    widths = scored.groupBy("card_type").agg(
        F.greatest(F.max("duration").cast("long"), F.lit(1).cast("long")).alias("band")
    )
    return scored.join(F.broadcast(widths), "card_type")


def window_pairs(
    scored: DataFrame,
    probe_cols: list[str] | None = None,
    row_cols: list[str] | None = None,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Every (probe, row) pair where the row lies in the probe's trailing window.

    ``scored`` needs seq, user_id, card_type, created_at, amount and duration.
    ``wanted`` (a table of seq) limits the probes; every row is a probe without it.
    Output columns: user_id, card_type, t_seq, t_created_at, t_duration,
    h_seq, h_created_at, h_amount, plus ``t_<c>`` for ``probe_cols`` and
    ``h_<c>`` for ``row_cols``.
    """
    probe_cols = probe_cols or []
    row_cols = row_cols or []
    banded = with_band(scored)
    probing = banded if wanted is None else banded.join(wanted.select("seq"), "seq", "left_semi")
    probes = probing.select(
        *KEY,
        F.col("seq").alias("t_seq"),
        F.col("created_at").alias("t_created_at"),
        F.col("duration").cast("long").alias("t_duration"),
        *[F.col(c).alias(f"t_{c}") for c in probe_cols],
        F.explode(
            F.sequence(
                F.floor(window_start(F.col("created_at"), F.col("duration")) / F.col("band")),
                F.floor(F.col("created_at") / F.col("band")),
            )
        ).alias("bucket"),
    )
    rows = banded.select(
        *KEY,
        F.floor(F.col("created_at") / F.col("band")).alias("bucket"),
        F.col("seq").alias("h_seq"),
        F.col("created_at").alias("h_created_at"),
        F.col("amount").alias("h_amount"),
        *[F.col(c).alias(f"h_{c}") for c in row_cols],
    )
    pairs = probes.join(rows, on=[*KEY, "bucket"], how="inner").where(
        (F.col("h_seq") <= F.col("t_seq"))
        & (F.col("h_created_at") >= window_start(F.col("t_created_at"), F.col("t_duration")))
        & (F.col("h_created_at") <= F.col("t_created_at"))
    )
    return pairs.drop("bucket")


def stats_aggregates(amount: Column, created_at: Column) -> list[Column]:
    """Window statistics over the amounts of a window's rows.

    Sums are taken as whole and fractional parts so the result is the exactly
    rounded sum, independent of the order Spark adds the rows in.
    """
    return [
        F.count(F.lit(1)).alias("window_rows"),
        F.sum(amount_whole(amount)).alias("_sum_whole"),
        F.sum(amount_fraction(amount)).alias("_sum_fraction"),
        F.max(widen(amount)).alias("window_max"),
        F.min(widen(amount)).alias("window_min"),
        F.min(created_at).alias("window_first"),
    ]


def finish_stats(df: DataFrame) -> DataFrame:
    """Combine the split sums into window_sum and add window_avg."""
    return (
        df.withColumn("window_sum", F.col("_sum_whole") + F.col("_sum_fraction"))
        .withColumn("window_avg", F.col("window_sum") / F.col("window_rows"))
        .drop("_sum_whole", "_sum_fraction")
    )


def window_stats(
    scored: DataFrame,
    pairs: DataFrame | None = None,
    extra_aggs: list[Column] | None = None,
) -> DataFrame:
    """One row per scored transaction with its window statistics.

    Keeps the columns of ``scored`` and adds window_rows, window_sum,
    window_avg, window_max, window_min (unfloored) and window_first.  Pass
    ``pairs`` to aggregate an already filtered pair set (eviction) and
    ``extra_aggs`` for further aggregates over the pair columns (``h_amount``
    and ``t_rule_type`` are available).
    """
    if pairs is None:
        pairs = window_pairs(scored, probe_cols=["rule_type"])
    aggs = stats_aggregates(F.col("h_amount"), F.col("h_created_at")) + (extra_aggs or [])
    per_probe = pairs.groupBy(F.col("t_seq").alias("seq")).agg(*aggs)
    return finish_stats(scored.join(per_probe, "seq"))


def running_max(
    df: DataFrame,
    value: Column | dict[str, Column],
    out: str | None = None,
    keys: list[str] | None = None,
    order_col: str = "seq",
    inclusive: bool = False,
    forward: bool = True,
    chunk_us: int = ARRIVAL_CHUNK_US,
) -> DataFrame:
    """Running maximum of ``value`` per key in arrival order, as column ``out``.

    A dictionary of values gives a running maximum for each name, in one scan.
    ``forward=True`` takes rows arriving before each row (``inclusive`` adds
    the row itself); ``forward=False`` takes rows arriving after it.  The scan
    is split by arrival hour so one hot key is spread over many tasks: a
    within-hour running maximum is combined with the maximum carried over
    from earlier (or later) hours, which comes from a per-key table with one
    row per hour.
    """
    keys = keys or KEY
    values = value if isinstance(value, dict) else {out: value}
    chunk = F.floor(F.col(order_col) / F.lit(chunk_us)).alias("_chunk")
    order = F.col(order_col) if forward else F.col(order_col).desc()
    chunk_order = F.col("_chunk") if forward else F.col("_chunk").desc()
    end = Window.currentRow if inclusive else -1
    base = df.withColumns({f"_value_{name}": v for name, v in values.items()} | {"_chunk": chunk})
    within = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    per_chunk = base.groupBy(*keys, "_chunk").agg(*[F.max(f"_value_{name}").alias(f"_value_{name}") for name in values])
    earlier = Window.partitionBy(*keys).orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(*keys, "_chunk", *[F.max(f"_value_{name}").over(earlier).alias(f"_carry_{name}") for name in values])
    return (
        base.withColumns({f"_within_{name}": F.max(f"_value_{name}").over(within) for name in values})
        .join(carried, on=[*keys, "_chunk"])
        .withColumns({name: F.greatest(f"_within_{name}", f"_carry_{name}") for name in values})
        .drop("_chunk", *[f"_{part}_{name}" for name in values for part in ("value", "within", "carry")])
    )
