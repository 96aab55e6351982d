"""Trailing windows of accounts with few rows per window, scored where the account's rows lie.

The rows are shuffled once, by key, and sorted by arrival. Each task then goes through its
accounts in turn and adds the window totals to the rows, so neither window pairs
nor partial totals are shuffled, and no join is needed to bring them back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from vigil.operators.windows import KEY

# Most window rows that are listed at once.
LISTED_ROWS = 1 << 20
TOTALS = {"n": LongType(), "whole": DoubleType(), "fraction": DoubleType(), "max": DoubleType(), "min": DoubleType(), "first": LongType()}
LATE_TOTALS = {f"late_{name}": TOTALS[name] for name in ("n", "whole", "fraction", "max")}


def _evicted_by(cut: np.ndarray, created: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Position of the first row from each row on, before its account's end, whose cut lies above the row's event time."""
    largest = [cut]  # of the 1, 2, 4, ... cuts from each position on
    while (step := 1 << (len(largest) - 1)) < len(cut):
        largest.append(np.maximum(largest[-1], np.append(largest[-1][step:], np.repeat(largest[-1][-1], step))))
    at = np.arange(len(cut))
    for level in range(len(largest) - 1, -1, -1):
        inside = np.flatnonzero(at + (1 << level) <= end)
        at[inside] += (largest[level][at[inside]] <= created[inside]) << level
    return at


def total_fields(starts: list[str], late: bool) -> list[StructField]:
    """The columns that hold the totals of one window for each column of ``starts``."""
    return [StructField(f"{start}_{name}", kind) for start in starts for name, kind in (TOTALS | (LATE_TOTALS if late else {})).items()]


def _totals(
    account: np.ndarray, created: np.ndarray, amount: np.ndarray, start: np.ndarray, evict: bool, late: bool
) -> dict[str, np.ndarray]:
    """The totals of each row's window; rows are sorted by account and arrival."""
    place = np.arange(len(account))
    gone = _evicted_by(start, created, np.searchsorted(account, account, "right")) if evict else np.full(len(account), len(account))
    order = np.lexsort((created, account))
    seconds, rank = np.unique(np.concatenate([created, start]), return_inverse=True)
    dated, opens = (account * len(seconds) + part for part in np.split(rank, 2))
    low, high = np.searchsorted(dated[order], opens, "left"), np.searchsorted(dated[order], dated, "right")
    found = {name: np.empty(len(account), np.int64 if kind == LongType() else np.float64) for name, kind in TOTALS.items()}
    if late:
        found |= {"late_n": np.zeros(len(account), np.int64), "late_whole": np.zeros(len(account)), "late_fraction": np.zeros(len(account))}
        found["late_max"] = np.full(len(account), -np.inf)
    sizes = high - low
    for part in np.split(place, np.flatnonzero(np.diff(np.cumsum(sizes) // LISTED_ROWS)) + 1):
        size = sizes[part]
        probe = np.repeat(part, size)
        at = order[np.arange(len(probe)) + np.repeat(low[part] - np.cumsum(size) + size, size)]
        if late:
            after = (at > probe) & (created[at] < created[probe])
            having, begin, count = np.unique(probe[after], return_index=True, return_counts=True)
            listed = amount[at[after]]
            whole = np.floor(listed)
            found["late_n"][having] = count
            if len(having):
                for name, total, values in (("whole", np.add, whole), ("fraction", np.add, listed - whole), ("max", np.maximum, listed)):
                    found[f"late_{name}"][having] = total.reduceat(values, begin)
        there = (at <= probe) & (gone[at] >= probe)
        probe, at = probe[there], at[there]
        begin = np.searchsorted(probe, part)  # every window holds its own row
        listed, whole = amount[at], np.floor(amount[at])
        found["n"][part] = np.diff(np.append(begin, len(probe)))
        for name, total, values in (
            ("whole", np.add, whole), ("fraction", np.add, listed - whole), ("max", np.maximum, listed), ("min", np.minimum, listed),
            ("first", np.minimum, created[at]),
        ):
            found[name][part] = total.reduceat(values, begin)
    return found


def windows_by_account(
    rows: DataFrame, starts: list[str], keys: list[str] | None = None, evict: bool = False, late: bool = False
) -> DataFrame:
    """The rows with the totals of one window for each column of ``starts``, which holds the window's first second.

    A window ends at its row's ``created_at`` and holds rows that arrived no later. With ``evict``,
    each row removes those older than its window from the windows of all later ones. Adds n, whole
    and fraction (the split sum), max, min and first (event time) as ``<start>_<name>``. ``late`` adds late_n,
    late_whole, late_fraction and late_max: those of the window's rows that arrived afterwards, without the row's own second.
    """
    keys = keys or KEY
    placed = rows.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy("seq")))

    def scored(table: pa.Table) -> Iterator[pa.RecordBatch]:
        place, created, amount = (table[c].to_numpy() for c in ("_place", "created_at", "amount"))
        account = np.cumsum(place == 1)
        table = table.drop_columns("_place")
        for start in starts:
            for name, values in _totals(account, created, amount.astype(np.float64), table[start].to_numpy(), evict, late).items():
                table = table.append_column(f"{start}_{name}", pa.array(values))
        yield from table.to_batches()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []  # the rows so far of an account that may go on in the next batch
        for batch in batches:
            begins = np.flatnonzero(batch["_place"].to_numpy() == 1)
            if len(begins):
                done = pa.Table.from_batches([*held, batch.slice(0, begins[-1])])
                if len(done):
                    yield from scored(done)
                held, batch = [], batch.slice(begins[-1])
            held.append(batch)
        if held:
            yield from scored(pa.Table.from_batches(held))

    return placed.mapInArrow(scan, StructType([*rows.schema.fields, *total_fields(starts, late)]))
