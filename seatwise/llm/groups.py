"""Key groups of sorted Arrow batches, for operators that compare the rows of one bounded group."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def key_groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """The rows of each run of equal ``keys`` (whole numbers without nulls); one group is held at a time."""
    held: list[pa.RecordBatch] = []
    current: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(key).to_numpy(zero_copy_only=False) for key in keys], axis=1)
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for i, j in zip([0, *cuts], [*cuts, len(values)], strict=True):
            if held and current != tuple(values[i]):
                yield pa.Table.from_batches(held)
                held = []
            current = tuple(values[i])
            held.append(batch.slice(i, j - i))
    if held:
        yield pa.Table.from_batches(held)


def whole_groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """The rows in tables of about one batch that never split a run of equal ``keys`` (whole numbers without nulls)."""
    held: list[pa.RecordBatch] = []
    last: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(key).to_numpy(zero_copy_only=False) for key in keys], axis=1)
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        if held and (len(cuts) or last != tuple(values[0])):
            at = int(cuts[-1]) if len(cuts) else 0
            yield pa.Table.from_batches([*held, batch.slice(0, at)])
            held = []
            batch = batch.slice(at)
        held.append(batch)
        last = tuple(values[-1])
    if held:
        yield pa.Table.from_batches(held)
