"""Trailing windows of any account: quiet ones whole, busy ones in pieces, at nearly linear cost.

Every window question here has the same shape: for a row ``t`` with a range
``[start, created_at]`` of event seconds, aggregate the rows ``h`` of the same key with
``start <= h.created_at <= t.created_at`` and ``h.seq <= t.seq``.  Pairing each row with
those of its window costs the sum of all window sizes, which grows with the square of
the rows per window of a busy key.  ``windows_by_piece`` avoids that:

* The arrivals of a key are cut into pieces of about ``PIECE_ROWS`` rows, and each row is
  shuffled to its piece only.
* Whatever else the windows of a piece hold arrived with earlier pieces, so that only its event time
  matters. These rows come as totals for each second, of the parts of event time that the piece's windows touch.
* Inside a piece, blocks of 1, 2, 4, ... rows with running totals in arrival order answer
  for any range (``range_totals``).

No task holds one key, but the arrivals of one hour stay together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigil.functions.scalars import amount_fraction, amount_whole, widen, window_start
from vigil.functions.totals import range_totals
from vigil.operators.accounts import total_fields, windows_by_account
from vigil.operators.windows import ARRIVAL_CHUNK_US, KEY
from vigil.session import materialize

# A key is cut into pieces when one of its event-time buckets (one
# longest-window length) holds more than this many rows.  Below it a
# transaction looks at no more than about twice as many window rows, which costs
# less than sorting blocks; above it the number of these rows grows
# with the square of the density.
HOT_BUCKET_ROWS = 1_024
# Nor may one task hold a key with more rows than this, however short its windows are.
LARGEST_KEY_ROWS = 500_000
# Rows of a key that are scored together.
PIECE_ROWS = 250_000
# Largest table with a row for each hot key that is sent whole to every task.
HOT_KEY_BROADCAST_LIMIT = 200_000


def _sent_whole(table: DataFrame) -> tuple[DataFrame, int]:
    """The table, broadcast once a count has proved it small, and its row count (capped just above the limit)."""
    table = materialize(table)
    count = table.limit(HOT_KEY_BROADCAST_LIMIT + 1).count()
    return (F.broadcast(table) if count <= HOT_KEY_BROADCAST_LIMIT else table), count


def hot_keys(rows: DataFrame, max_bucket_rows: int, keys: list[str] | None = None) -> tuple[DataFrame, int]:
    """Keys with more than ``max_bucket_rows`` rows in one event-time bucket of width ``band``, or too many for one task.

    At most ``rows / max_bucket_rows`` keys qualify; the table is broadcast
    only after a count proves it small, otherwise it is joined by shuffle.
    Returns the table and its row count (capped just above the broadcast
    limit).
    """
    keys = keys or KEY
    per_bucket = rows.groupBy(*keys, F.floor(F.col("created_at") / F.col("band")).alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    large = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > LARGEST_KEY_ROWS)
    dense = per_bucket.where(F.col("_rows") > max_bucket_rows)
    return _sent_whole(dense.select(*keys).unionByName(large.select(*keys)).distinct())


def _in_pieces(rows: DataFrame, keys: list[str], chunk_us: int) -> DataFrame:
    """The rows with ``_piece``, numbered in arrival order from 1, and ``_begins``, the hours with which their key's pieces begin."""
    chunk = F.floor(F.col("seq") / F.lit(chunk_us))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    piece = F.floor(F.coalesce(F.sum("_rows").over(before), F.lit(0)) / F.lit(PIECE_ROWS))
    begins = (
        rows.groupBy(*keys, chunk.alias("_chunk")).agg(F.count(F.lit(1)).alias("_rows"))
        .select(*keys, "_chunk", piece.alias("_piece"))
        .groupBy(*keys, "_piece").agg(F.min("_chunk").alias("_chunk"))
        .groupBy(*keys).agg(F.sort_array(F.collect_list("_chunk")).alias("_begins"))
    )
    return rows.join(_sent_whole(begins)[0], keys).withColumn("_piece", F.size(F.filter("_begins", lambda begin: begin <= chunk)))


def _piece_totals(rows: pa.Table, others: pa.Table, starts: list[str], late: bool) -> pa.Table:
    """The asked rows of a piece with their totals; ``others`` are totals by second of rows in other pieces."""
    seq, created, amount, counted, asked = (rows[c].to_numpy() for c in ("seq", "created_at", "amount", "_counted", "_asked"))
    place, amount = np.searchsorted(np.sort(seq), seq, "right"), amount[counted].astype(np.float64)
    last = len(seq) + 1
    dated = np.concatenate([created[counted], others["created_at"].to_numpy()])
    order = np.argsort(dated, kind="stable")
    dated = dated[order]
    places = np.concatenate([place[counted], np.where(others["_before"].to_numpy(), 0, last)])[order]
    own = {"n": np.ones(len(amount)), "whole": np.floor(amount), "fraction": amount - np.floor(amount), "max": amount, "min": amount}
    n, whole, fraction, largest, least = (np.concatenate([own[c], others[c].to_numpy()])[order] for c in own)
    values, peaks = np.stack([n, whole, fraction], axis=1), np.stack([largest, -least, -np.arange(len(dated), dtype=float)], axis=1)

    rows, place, created = rows.filter(pa.array(asked)), place[asked], created[asked]
    found, high = rows.drop_columns(["_piece", "_counted", "_asked"]), np.searchsorted(dated, created, "right")
    for start in starts:
        low = np.searchsorted(dated, rows[start].to_numpy(), "left")
        sums, best = range_totals(places, values, peaks, low, high, place + 1)
        none = sums[:, 0] == 0
        first = dated[np.where(none, 0, -best[:, 2]).astype(np.int64)] if len(dated) else np.zeros(len(none), np.int64)
        columns = [pa.array(sums[:, 0].astype(np.int64)), pa.array(sums[:, 1]), pa.array(sums[:, 2])]
        columns += [pa.array(column, mask=none) for column in (best[:, 0], -best[:, 1], first)]
        if late:
            sums, best = range_totals(last - places, values, peaks[:, 0], low, np.searchsorted(dated, created, "left"), last - place)
            columns += [pa.array(sums[:, 0].astype(np.int64)), pa.array(sums[:, 1]), pa.array(sums[:, 2]), pa.array(best)]
        for field, column in zip(total_fields([start], late), columns, strict=True):
            found = found.append_column(field.name, column)
    return found


def windows_by_piece(
    rows: DataFrame, starts: list[str], keys: list[str] | None = None, counted: Column | None = None, asked: Column | None = None,
    late: bool = False, chunk_us: int = ARRIVAL_CHUNK_US,
) -> DataFrame:
    """As ``windows_by_account``, for keys with many rows in their windows.

    ``rows`` need ``band``, at least the length of every window of their key. Windows hold only ``counted``
    rows, and only ``asked`` ones are returned. A window that holds none has n = 0 and null extremes.
    """
    keys = keys or KEY
    counted, asked = (F.lit(True) if flag is None else flag for flag in (counted, asked))
    placed = _in_pieces(rows, keys, chunk_us)
    several = placed.where(F.size("_begins") > 1)
    begin = F.least(*starts) if len(starts) > 1 else F.col(starts[0])
    width = F.greatest(F.floor(F.col("band") / F.lit(4)), F.lit(1))
    touched = several.where(asked & (begin <= F.col("created_at"))).select(
        *keys, "_piece", F.explode(F.sequence(F.floor(begin / width), F.floor(F.col("created_at") / width))).alias("_part")
    ).distinct()
    amount = F.col("amount")
    seconds = several.where(counted).groupBy(*keys, F.col("_piece").alias("_from"), "created_at", F.floor(F.col("created_at") / width).alias("_part")).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(amount_whole(amount)).alias("whole"), F.sum(amount_fraction(amount)).alias("fraction"),
        F.max(widen(amount)).alias("max"), F.min(widen(amount)).alias("min"),
    )
    others = touched.join(seconds, [*keys, "_part"]).where(F.col("_from") != F.col("_piece") if late else F.col("_from") < F.col("_piece")).select(
        *[F.col(c).alias(f"_of_{c}") for c in (*keys, "_piece")], (F.col("_from") < F.col("_piece")).alias("_before"), "created_at", "n", "whole", "fraction", "max", "min"
    )
    own = placed.select(*rows.columns, "_piece", counted.alias("_counted"), asked.alias("_asked"))

    def scored(piece: pa.Table, beside: pa.Table) -> pa.Table:
        return _piece_totals(piece, beside, starts, late)

    return own.groupBy(*keys, "_piece").cogroup(others.groupBy(*[f"_of_{c}" for c in (*keys, "_piece")])).applyInArrow(
        scored, StructType([*rows.schema.fields, *total_fields(starts, late)])
    )


def trailing_totals(
    rows: DataFrame, starts: list[str], keys: list[str] | None = None, hot_bucket_rows: int = HOT_BUCKET_ROWS, late: bool = False
) -> DataFrame:
    """The rows with their windows' totals: busy keys piece by piece, the others account by account."""
    keys = keys or KEY
    hot, count = hot_keys(rows, hot_bucket_rows, keys)
    if not count:
        return windows_by_account(rows, starts, keys, late=late)
    quiet, busy = rows.join(hot, keys, "left_anti"), rows.join(hot, keys, "left_semi")
    return windows_by_account(quiet, starts, keys, late=late).unionByName(windows_by_piece(busy, starts, keys, late=late))


def band_pairs(probes: DataFrame, rows: DataFrame, keys: list[str] | None = None, row_cols: list[str] | None = None) -> DataFrame:
    """Every (probe, row) with the row in ``[lo, hi]`` and arrived no later than the probe.

    An equi-join on (key, event-time bucket of width ``band``); each probe
    looks at the buckets its range touches.  Output: probe_id, t_seq, lo, hi,
    h_seq, h_created_at, h_amount and ``h_<c>`` for ``row_cols``.
    """
    keys = keys or KEY
    row_cols = row_cols or []
    width = F.greatest(F.col("band").cast("long"), F.lit(1).cast("long"))
    asks = probes.select(
        *keys, "probe_id", "t_seq", "lo", "hi",
        F.explode(F.sequence(F.floor(F.col("lo") / width), F.floor(F.col("hi") / width))).alias("_bucket"),
    )
    found = rows.select(
        *keys,
        F.floor(F.col("created_at") / width).alias("_bucket"),
        F.col("seq").alias("h_seq"),
        F.col("created_at").alias("h_created_at"),
        F.col("amount").alias("h_amount"),
        *[F.col(c).alias(f"h_{c}") for c in row_cols],
    )
    return (
        asks.join(found, on=[*keys, "_bucket"])
        .where(
            (F.col("h_seq") <= F.col("t_seq"))
            & (F.col("h_created_at") >= F.col("lo"))
            & (F.col("h_created_at") <= F.col("hi"))
        )
        .drop("_bucket")
    )


def trailing_count_sum(
    rows: DataFrame,
    windows: dict[str, int],
    keys: list[str] | None = None,
    hot_bucket_rows: int = HOT_BUCKET_ROWS,
) -> DataFrame:
    """Exact count and sum of each row's trailing windows, for several lengths at once.

    ``rows`` has seq, the key columns, created_at and amount.  ``windows`` maps
    a tag to the window length in seconds.  The window of row ``t`` holds rows
    of its key with ``seq <= t.seq`` and ``created_at`` in
    ``[t.created_at - length, t.created_at]``.

    Result: seq plus ``n_<tag>`` and ``sum_<tag>`` per window.
    """
    keys = keys or KEY
    base = materialize(rows.select("seq", *keys, "created_at", "amount")).withColumn("band", F.lit(max(1, *windows.values())))
    begins = {f"_{tag}": window_start(F.col("created_at"), F.lit(length)) for tag, length in windows.items()}
    return trailing_totals(base.withColumns(begins), list(begins), keys, hot_bucket_rows).select("seq", *[
        c for tag in windows
        for c in (F.col(f"_{tag}_n").alias(f"n_{tag}"), (F.col(f"_{tag}_whole") + F.col(f"_{tag}_fraction")).alias(f"sum_{tag}"))
    ])
