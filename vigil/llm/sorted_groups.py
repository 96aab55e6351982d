"""Read sorted partitions group by group, however Arrow cuts them into batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterator[pa.RecordBatch], columns: int) -> Iterator[pa.Table]:
    """Yield the rows of each group; the first ``columns`` columns name it and hold no nulls."""
    held: list[pa.RecordBatch] = []
    last: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        names = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(columns)]
        changed = np.zeros(batch.num_rows - 1, bool)
        for column in names:
            changed |= column[1:] != column[:-1]
        cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:], strict=False):
            name = tuple(column[low] for column in names)
            if held and name != last:
                yield pa.Table.from_batches(held)
                held = []
            last = name
            held.append(batch.slice(low, high - low))
    if held:
        yield pa.Table.from_batches(held)
