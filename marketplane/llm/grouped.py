"""Groups of rows inside a sorted partition, many at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole groups of ``key``, with the first row of each group, from rows sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if held and held[-1][key][-1].as_py() != keys[0] or last:
            # The last group may go on in the next batch.
            yield from _table([*held, batch.slice(0, last)], key)
            held = []
        held.append(batch.slice(last))
    yield from _table(held, key)


def _table(parts: list[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    if parts and (table := pa.Table.from_batches(parts)).num_rows:
        keys = table[key].to_numpy()
        yield table, np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1])
