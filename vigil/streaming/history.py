"""The transactions of accounts with one card type, as the streaming job keeps them.

What a transaction scores depends only on which transactions and rules exist, never on
when they were delivered. So each row carries the moment from which it is gone
(the first arrival for which an earlier transaction has evicted it), and rows stay
for some time after that. A record that is delivered late then meets the history
of its own arrival, and the transactions after it are scored again.

All work is done on whole arrays that hold many accounts, since most accounts have a few
rows only. Sums over "this range of event times, arrived
by then" come from blocks of 1, 2, 4, ... rows with running totals in arrival
order, so an account with ten times the rows takes little more than ten times as long.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from vigil.functions.scalars import MICROS_PER_SECOND
from vigil.functions.totals import largest_present, range_totals

NEVER = np.iinfo(np.int64).max
FIRST = np.iinfo(np.int64).min
NO_RULE = -1
# Most window rows that are listed at once.
LISTED_ROWS = 1 << 20
# ``settled`` is the arrival up to which the results of the row's account are final.
ROW = np.dtype([
    ("user", "<i8"), ("settled", "<i8"),
    ("seq", "<i8"), ("created", "<i8"), ("amount", "<f8"), ("gone", "<i8"), ("partition", "<i4"), ("offset", "<i8"),
    ("id", "<i8"), ("has_id", "?"), ("told", "?"), ("alert", "?"), ("value", "<f8"), ("rule_seq", "<i8"),
])


@dataclass
class Rules:
    """All versions of a card type's rule in arrival order; ``fixed`` applies the last one to everything."""

    seq: np.ndarray
    kind: np.ndarray
    limit: np.ndarray
    duration: np.ndarray
    fixed: bool = False

    def at(self, seqs: np.ndarray) -> np.ndarray:
        """Index of the newest version that arrived no later than each transaction, or ``NO_RULE``."""
        if self.fixed:
            return np.full(len(seqs), len(self.seq) - 1)
        return np.searchsorted(self.seq, seqs, "right") - 1


def selected_values(kinds: np.ndarray, total: np.ndarray, count: np.ndarray, largest: np.ndarray) -> np.ndarray:
    """The aggregates that rule types select: SUM, MAX floored at zero, else the mean."""
    return np.where(kinds == "MAX", np.maximum(largest, 0.0), np.where(kinds == "SUM", total, total / count))


def account_keys(*columns: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """One number for each (account, value) of several columns, in the order of accounts and then of values."""
    account = np.unique(np.concatenate([users for users, _ in columns]), return_inverse=True)[1]
    value = np.unique(np.concatenate([values for _, values in columns]), return_inverse=True)[1]
    keys = account * (int(value.max(initial=0)) + 1) + value
    return np.split(keys, np.cumsum([len(users) for users, _ in columns])[:-1])


def _start(created: np.ndarray, duration: np.ndarray) -> np.ndarray:
    """created - duration, held at the smallest number."""
    return np.maximum(created, FIRST + duration) - duration


def gone_from(rows: np.ndarray, by: np.ndarray, duration: np.ndarray) -> np.ndarray:
    """The arrival from which each row is gone, given the transactions ``by`` that evict and their windows' lengths.

    A transaction removes rows of its account dated before its window that arrived no later than itself: for
    everything after it or, if it is dated ahead of its arrival, from that date on.
    """
    gone = np.full(len(rows), NEVER)
    if not len(by) or not len(rows):
        return gone
    order = np.lexsort((by["seq"], by["user"]))
    by, duration = by[order], duration[order]
    cut = _start(by["created"], duration)
    ahead = by["created"] > by["seq"] // MICROS_PER_SECOND
    fires = np.where(ahead, np.minimum(by["created"], NEVER // MICROS_PER_SECOND - 1) * MICROS_PER_SECOND, by["seq"] + 1)
    begin, end = (np.searchsorted(by["user"], rows["user"], side) for side in ("left", "right"))
    arrived, evicting = account_keys((rows["user"], rows["seq"]), (by["user"], by["seq"]))
    low = np.searchsorted(evicting, arrived, "left")

    # Rows older than all evicting transactions of their account: the first to fire with a later cut.
    older = np.flatnonzero((low == begin) & (begin < end))
    by_fire = np.lexsort((fires, by["user"]))
    dated, cuts = account_keys((rows["user"], rows["created"]), (by["user"], cut))
    first = np.searchsorted(np.maximum.accumulate(cuts[by_fire]), dated[older], "right")
    gone[older] = np.where(first < end[older], np.append(fires[by_fire], NEVER)[first], NEVER)

    others = np.flatnonzero((low > begin) & (low < end))
    if len(others):
        place = np.empty(len(cut), np.int64)
        place[np.argsort(cut)[::-1]] = np.arange(len(cut))
        above = len(cut) - np.searchsorted(np.sort(cut), rows["created"][others], "right")
        _, soonest = range_totals(place, np.zeros((len(cut), 0)), -fires, low[others], end[others], above)
        gone[others] = np.where(soonest == FIRST, NEVER, -soonest)
    return gone


def _listed_values(
    amount: np.ndarray, seq: np.ndarray, gone: np.ndarray, low: np.ndarray, high: np.ndarray, by: np.ndarray, kinds: np.ndarray
) -> np.ndarray:
    """The selected aggregates over rows low to high that are there at arrival ``by``, from lists of these rows."""
    values, sizes = np.empty(len(low)), high - low
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // LISTED_ROWS)) + 1
    for part in np.split(np.arange(len(low)), cuts) if len(low) else ():
        size = sizes[part]
        probe = np.repeat(np.arange(len(part)), size)
        at = np.arange(len(probe)) + np.repeat(low[part] - np.cumsum(size) + size, size)
        there = (seq[at] <= by[part][probe]) & (gone[at] > by[part][probe])
        probe, listed = probe[there], amount[at[there]]
        begin, whole = np.searchsorted(probe, np.arange(len(part))), np.floor(listed)
        total = np.add.reduceat(whole, begin) + np.add.reduceat(listed - whole, begin)
        values[part] = selected_values(kinds[part], total, np.bincount(probe, minlength=len(part)), np.maximum.reduceat(listed, begin))
    return values


def _summed_values(
    amount: np.ndarray, seq: np.ndarray, gone: np.ndarray, low: np.ndarray, high: np.ndarray, by: np.ndarray, kinds: np.ndarray
) -> np.ndarray:
    """As ``_listed_values``, from running totals: for one account with many rows in its windows."""
    whole = np.floor(amount)
    parts = np.stack([np.ones(len(amount)), whole, amount - whole], axis=1)
    arrivals, leaves = np.sort(seq), np.sort(gone)
    arrived, largest = range_totals(np.searchsorted(arrivals, seq), parts, amount, low, high, np.searchsorted(arrivals, by, "right"))
    left, _ = range_totals(np.searchsorted(leaves, gone), parts, amount, low, high, np.searchsorted(leaves, by, "right"))
    count, total = arrived[:, 0] - left[:, 0], (arrived[:, 1] - left[:, 1]) + (arrived[:, 2] - left[:, 2])
    values = selected_values(kinds, total, count, largest)
    again = np.flatnonzero((kinds == "MAX") & (left[:, 0] > 0))  # the largest amount may be among those that have left
    if len(again):
        times = np.unique(by[again])
        stay = np.searchsorted(times, seq), np.searchsorted(times, gone)
        largest = largest_present(amount, *stay, low[again], high[again], np.searchsorted(times, by[again]))
        values[again] = np.maximum(largest, 0.0)
    return values


def window_values(rows: np.ndarray, gone: np.ndarray, asked: np.ndarray, which: np.ndarray, rules: Rules) -> np.ndarray:
    """The aggregate that its rule selects, for the rows at the positions ``asked``."""
    order = np.lexsort((rows["created"], rows["user"]))
    probes, rows, gone = rows[asked], rows[order], gone[order]
    start = _start(probes["created"], rules.duration[which])
    dated, first, last = account_keys((rows["user"], rows["created"]), (probes["user"], start), (probes["user"], probes["created"]))
    low, high = np.searchsorted(dated, first, "left"), np.searchsorted(dated, last, "right")
    users, begin, size = np.unique(rows["user"], return_index=True, return_counts=True)
    account = np.searchsorted(users, probes["user"])
    busy = np.bincount(account, high - low, len(users)) > 64 * size
    columns, by, kinds = [rows["amount"], rows["seq"], gone], probes["seq"], rules.kind[which]
    values, few = np.empty(len(asked)), np.flatnonzero(~busy[account])
    values[few] = _listed_values(*columns, low[few], high[few], by[few], kinds[few])
    for k in np.flatnonzero(busy):
        own, part = np.flatnonzero(account == k), slice(begin[k], begin[k] + size[k])
        values[own] = _summed_values(*(column[part] for column in columns), low[own] - begin[k], high[own] - begin[k], by[own], kinds[own])
    return values


def score_account(
    rows: np.ndarray, settled: int, new: np.ndarray, rules: Rules, keep_us: int, changed_from: int = NEVER
) -> tuple[np.ndarray, int, np.ndarray, np.ndarray]:
    """Add new transactions to the histories of their accounts and score what they or a late rule change.

    An account's results are final up to ``keep_us`` before its newest arrival; ``settled`` is the latest such
    arrival of all accounts. Returns the rows to keep, the new ``settled``, the rows to report (new or with another
    result) and whether each had alerted before.
    """
    if not len(rows) + len(new):
        return rows, settled, new, np.zeros(0, bool)
    is_new = np.concatenate([np.zeros(len(rows), bool), np.ones(len(new), bool)])
    rows = np.concatenate([rows, new])
    order = np.lexsort((rows["offset"], rows["partition"], rows["seq"], rows["user"]))
    rows, is_new = rows[order], is_new[order]
    _, begin, account = np.unique(rows["user"], return_index=True, return_inverse=True)
    final = np.maximum.reduceat(rows["settled"], begin)
    which = rules.at(rows["seq"])
    active = is_new | (rows["seq"] > final[account])
    # Settled rows stay what they were, whatever rule arrives late.
    member = np.where(active, which != NO_RULE, True)
    evicts = np.flatnonzero(active & member)

    def gone(evicting: np.ndarray) -> np.ndarray:
        return np.minimum(rows["gone"], gone_from(rows, rows[evicting], rules.duration[which[evicting]]))

    changed = np.minimum(changed_from, np.minimum.reduceat(np.where(is_new, rows["seq"], NEVER), begin))
    asked = np.flatnonzero(active & member & (rows["seq"] >= changed[account]))
    members = np.flatnonzero(member)
    values = window_values(rows[members], gone(evicts)[members], np.searchsorted(members, asked), which[asked], rules)
    differs = ~rows["told"][asked] | (rows["value"][asked] != values) | (rows["rule_seq"][asked] != rules.seq[which[asked]])
    before = rows["alert"][asked][differs]
    rows["value"][asked], rows["rule_seq"][asked], rows["told"][asked] = values, rules.seq[which[asked]], True
    rows["alert"][asked] = values >= rules.limit[which[asked]]
    reported = rows[asked][differs]

    final = np.maximum(final, np.maximum.reduceat(rows["seq"], begin) - keep_us)
    rows["settled"] = final[account]
    rows["gone"] = gone(evicts[rows["seq"][evicts] <= rows["settled"][evicts]])
    kept = (rows["seq"] > rows["settled"]) | (member & (rows["gone"] > rows["settled"] + 1))
    return rows[kept], max(settled, int(final.max())), reported, before
