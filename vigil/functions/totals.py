"""Totals over ranges of rows, restricted to those that arrived by then."""

from __future__ import annotations

import numpy as np


def range_totals(
    places: np.ndarray, values: np.ndarray, peaks: np.ndarray, low: np.ndarray, high: np.ndarray, bound: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each query, totals of ``values`` and the greatest peaks over rows low to high whose place is below the bound.

    Places are whole numbers from 0; ``values`` has a column for each total, ``peaks`` one column or
    several. A range is cut into blocks of 1, 2, 4, ... rows; each block
    is sorted by place, so that a search and a running total answer for it.
    """
    size = 1 << max(len(places) - 1, 0).bit_length()
    last = int(places.max(initial=0)) + 1
    least = -np.inf if peaks.dtype.kind == "f" else np.iinfo(np.int64).min
    filled = np.full(size, last)
    filled[: len(places)] = places
    sums, best = np.zeros((len(low), values.shape[1])), np.full((len(low), *peaks.shape[1:]), least, peaks.dtype)
    values = np.concatenate([values, np.zeros((size - len(values), values.shape[1]))])
    peaks = np.concatenate([peaks, np.full((size - len(peaks), *peaks.shape[1:]), least, peaks.dtype)])
    low, high, bound, at = low.copy(), high.copy(), np.minimum(bound, last), np.arange(size)
    order = at
    for level in range(size.bit_length()):
        if not (low < high).any():
            break
        keys = (order >> level) * (last + 1) + filled[order]
        merged = np.argsort(keys, kind="stable")  # of two sorted halves for each block
        order, keys = order[merged], keys[merged]
        blocks = (size >> level, 1 << level)
        totals = np.cumsum(values[order].reshape(*blocks, values.shape[1]), axis=1).reshape(values.shape)
        tops = np.maximum.accumulate(peaks[order].reshape(*blocks, *peaks.shape[1:]), axis=1).reshape(peaks.shape)
        odd_low, odd_high = np.flatnonzero((low < high) & (low & 1 == 1)), np.flatnonzero((low < high) & (high & 1 == 1))
        high[odd_high] -= 1
        for query, block in ((odd_low, low[odd_low]), (odd_high, high[odd_high])):
            end = np.searchsorted(keys, block * (last + 1) + bound[query])
            some = end > block << level
            query, end = query[some], end[some] - 1
            sums[query] += totals[end]
            best[query] = np.maximum(best[query], tops[end])
        low[odd_low] += 1
        low, high = low >> 1, high >> 1
    return sums, best


def _range_max(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The greatest value from low to high for each query, minus infinity for an empty range."""
    best, size, step = np.full(len(low), -np.inf), high - low, 1
    while (size >= step).any():
        some = np.flatnonzero((size >= step) & (size < 2 * step))
        best[some] = np.maximum(values[low[some]], values[high[some] - step])
        values, step = np.maximum(values[:-step], values[step:]), 2 * step  # of twice as many values from each position on
    return best


def largest_present(
    values: np.ndarray, begin: np.ndarray, end: np.ndarray, low: np.ndarray, high: np.ndarray, at: np.ndarray
) -> np.ndarray:
    """For each query, the greatest value over rows low to high that are there at its time.

    A row is there from ``begin`` until before ``end``; times are whole numbers from 0. Its stay is cut
    into blocks of 1, 2, 4, ... times, at most two for each size, and a query looks at the one block of each size that holds its time.
    """
    best, begin, end = np.full(len(low), -np.inf), begin.copy(), end.copy()
    while (begin < end).any():
        first, last = np.flatnonzero((begin < end) & (begin & 1 == 1)), np.flatnonzero((begin < end) & (end & 1 == 1))
        end[last] -= 1
        keys = np.concatenate([begin[first], end[last]]) * (len(values) + 1) + np.concatenate([first, last])
        keys.sort()
        block = at * (len(values) + 1)
        best = np.maximum(best, _range_max(values[keys % (len(values) + 1)], np.searchsorted(keys, block + low), np.searchsorted(keys, block + high)))
        begin[first] += 1
        begin, end, at = begin >> 1, end >> 1, at >> 1
    return best
