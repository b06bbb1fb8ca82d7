"""Arrow batches of sorted rows, cut where a group ends."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """(rows, first row of each group and the end) with every group complete; `key` is a long column without nulls.

    Rows of a group must follow one another; at most one group and one batch are held.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            changes = np.concatenate([[0], changes])
        if len(changes):
            yield _groups([*held, batch.slice(0, int(changes[-1]))], key)
            held = []
        held.append(batch.slice(int(changes[-1]) if len(changes) else 0))
    if held:
        yield _groups(held, key)


def _groups(parts: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(parts).combine_chunks()
    keys = table.column(key).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
