"""History eviction as the streaming job applies it, expressed in batch.

Every scored transaction ``c`` sets a timer at its own event time; when it
fires, rows of the same key with ``created_at < c.created_at - duration(c)``
leave the key's history.  With eviction applied right after each transaction,
row ``b`` is missing from the window of a later ``a`` exactly when some ``c``
with ``b.seq <= c.seq < a.seq`` has ``cut(c) = c.created_at - duration(c) >
b.created_at``.

A *reset* is a row dated so far ahead that its window begins after its own
arrival. It evicts everything that arrived before it and was not itself dated ahead.
Let ``epoch(x)`` be the last reset before ``x``, and ``cut_before(x)`` the largest cut
of the other rows arriving before ``x``.

* Usually ``cut_before(b) <= b.created_at``: no row before ``b`` could evict it. Then ``b`` is
  in the history of ``a`` iff both lie in the same epoch and ``cut_before(a) <=
  b.created_at``: one comparison per pair. One row with a wrong date thus costs nothing extra.
* Otherwise ``b`` is late (older than some earlier row's window), or dated
  ahead far enough to outlast the next reset.  For these
  rare rows the expiry ``E(b)``, the first later arrival whose cut exceeds
  ``b.created_at``, is searched in blocks of arrival time, and ``b``
  stays in ``a``'s window iff ``a.seq <= E(b)``.

Running maxima are split by arrival hour, so no step holds a hot key in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.scalars import MICROS_PER_SECOND, arrival_second, window_start
from vigil.operators.windows import ARRIVAL_CHUNK_US, KEY, running_max
from vigil.session import materialize

# The smallest block of arrival time searched for a late row's expiry (one minute); a
# block of the next level holds 2^8 of them.
EXPIRY_SEARCH_CHUNK_US = 60 * 1_000_000
BLOCK_BITS = 8
TOP_LEVEL = 2


def _cut() -> Column:
    return window_start(F.col("created_at"), F.col("duration"))


def eviction_marks(
    scored: DataFrame, chunk_us: int = ARRIVAL_CHUNK_US, search_chunk_us: int = EXPIRY_SEARCH_CHUNK_US
) -> DataFrame:
    """Add epoch, cut_before, late and expiry_seq to each scored row.

    ``expiry_seq`` is only set for late rows; null means never evicted.
    """
    ahead = _cut() > arrival_second(F.col("seq"))
    maxima = {"cut_before": F.when(~ahead, _cut()), "epoch": F.when(ahead, F.col("seq"))}
    marked = materialize(running_max(scored, maxima, chunk_us=chunk_us).withColumn("epoch", F.coalesce("epoch", F.lit(-1).cast("long"))))
    # Each epoch ends with the next reset.
    resets = marked.where(ahead).select(*KEY, "epoch", _cut().alias("_reset_cut"))
    dated_ahead = marked.where(F.col("created_at") > arrival_second(F.col("seq"))).select(*KEY, "epoch", "seq", "created_at")
    outlasting = dated_ahead.join(resets, [*KEY, "epoch"]).where(F.col("created_at") >= F.col("_reset_cut")).select("seq")
    old = marked.where(F.col("cut_before") > F.col("created_at")).select("seq")
    late = materialize(marked.join(old.unionByName(outlasting).distinct(), "seq", "left_semi").select(*KEY, "seq", "created_at"))
    expiry = late.select("seq", F.lit(True).alias("late")).join(_first_larger_cut(late, scored, search_chunk_us), "seq", "left")
    return marked.join(expiry, "seq", "left").withColumn("late", F.coalesce("late", F.lit(False)))


def _block(level: Column | int) -> Column:
    """The block of a level that holds a smallest block."""
    return F.call_function("shiftright", F.col("_chunk"), F.lit(level) * BLOCK_BITS if isinstance(level, int) else level * BLOCK_BITS)


def _parent(level: Column) -> Column:
    """The block one level up; blocks of the top level have the same."""
    return F.when(level < TOP_LEVEL, _block(level + 1)).otherwise(F.lit(0).cast("long"))


def _first_larger_cut(late: DataFrame, scored: DataFrame, chunk_us: int) -> DataFrame:
    """Rows (seq, expiry_seq): the first row of the key after each late row whose cut exceeds its event time.

    A late row looks at its own smallest block, then at the later blocks beside it, then at those
    beside the next larger block, and so on. In the first block with a large enough cut, it
    goes down again. It meets at most 2^8 blocks for each step, however long the log is.
    """
    chunk = F.floor(F.col("seq") / F.lit(chunk_us))
    cuts = scored.select(*KEY, F.col("seq").alias("c_seq"), _cut().alias("c_cut"), chunk.alias("_chunk"))
    asked = late.select(*KEY, F.col("seq").alias("b_seq"), F.col("created_at").alias("b_created_at"), chunk.alias("_chunk"))
    larger = F.col("c_cut") > F.col("b_created_at")
    levels = F.explode(F.sequence(F.lit(0), F.lit(TOP_LEVEL))).alias("_level")
    per_chunk = cuts.groupBy(*KEY, "_chunk").agg(F.max("c_cut").alias("c_cut")).select("*", levels)
    blocks = per_chunk.groupBy(*KEY, "_level", _parent(F.col("_level")).alias("_parent"), _block(F.col("_level")).alias("_found")).agg(F.max("c_cut").alias("c_cut"))

    near = asked.join(cuts, [*KEY, "_chunk"]).where((F.col("c_seq") > F.col("b_seq")) & larger).groupBy("b_seq").agg(F.min("c_seq").alias("expiry_seq"))
    beside = asked.select("*", levels).select(*KEY, "b_seq", "b_created_at", "_level", _parent(F.col("_level")).alias("_parent"), _block(F.col("_level")).alias("_own"))
    first = (
        beside.join(blocks, [*KEY, "_level", "_parent"]).where((F.col("_found") > F.col("_own")) & larger)
        .groupBy(*KEY, "b_seq", "b_created_at").agg(F.min(F.struct("_level", "_found")).alias("_first"))
        .select(*KEY, "b_seq", "b_created_at", "_first._level", "_first._found")
    )
    first = materialize(first.join(near, "b_seq", "left_anti"))
    columns = [*KEY, "b_seq", "b_created_at", "_found"]
    found = first.where(F.col("_level") == TOP_LEVEL).select(*columns)
    for level in range(TOP_LEVEL - 1, -1, -1):
        inside = blocks.where(F.col("_level") == level).drop("_level")
        found = (
            found.withColumnRenamed("_found", "_parent").join(inside, [*KEY, "_parent"]).where(larger)
            .groupBy(*KEY, "b_seq", "b_created_at").agg(F.min("_found").alias("_found"))
            .unionByName(first.where(F.col("_level") == level).select(*columns))
        )
    far = found.withColumnRenamed("_found", "_chunk").join(cuts, [*KEY, "_chunk"]).where(larger).groupBy("b_seq").agg(F.min("c_seq").alias("expiry_seq"))
    return near.unionByName(far).withColumnRenamed("b_seq", "seq")


def retained_in_window() -> F.Column:
    """Pair condition: row ``h`` is still in probe ``t``'s history when ``t`` is scored."""
    usual = ~F.col("h_late") & (F.col("t_epoch") == F.col("h_epoch")) & (
        F.col("t_cut_before").isNull() | (F.col("t_cut_before") <= F.col("h_created_at"))
    )
    late = F.col("h_late") & (F.col("h_expiry_seq").isNull() | (F.col("t_seq") <= F.col("h_expiry_seq")))
    return usual | late


def history_eviction(scored: DataFrame, chunk_us: int = ARRIVAL_CHUNK_US) -> DataFrame:
    """Rows each key still holds after all input.

    Row ``b`` is retained unless a row arriving at or after it has a cut above
    ``b.created_at``.  A quiet key keeps its last window forever.
    """
    marked = running_max(scored, _cut(), "cut_after", forward=False, inclusive=True, chunk_us=chunk_us)
    return marked.where(
        F.col("cut_after").isNull() | (F.col("cut_after") <= F.col("created_at"))
    ).select("seq", "user_id", "card_type", "created_at")


def open_history(scored: DataFrame, chunk_us: int = ARRIVAL_CHUNK_US) -> DataFrame:
    """Rows each key still needs after all input when future-dated rows evict late.

    The eviction of a row dated after its arrival waits until its key's arrivals
    reach that date. ``waiting_duration`` is the duration of rows whose
    eviction still waits, and null for all others. Such rows are never
    evicted themselves: every cut that took effect lies before their date.
    """
    last = scored.groupBy(*KEY).agg(F.floor(F.max("seq") / F.lit(MICROS_PER_SECOND)).alias("_last_arrival"))
    waits = F.col("created_at") > F.col("_last_arrival")
    marked = running_max(
        scored.join(last, on=KEY), F.when(~waits, _cut()), "cut_after", forward=False, inclusive=True, chunk_us=chunk_us
    )
    return marked.where(F.col("cut_after").isNull() | (F.col("cut_after") <= F.col("created_at"))).select(
        "seq", "user_id", "card_type", "created_at", F.col("amount").cast("double").alias("amount"),
        F.when(waits, F.col("duration").cast("long")).alias("waiting_duration"),
    )
