"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each start, that many consecutive integers from it, all in one array."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Marks the first row, and each row that differs in some column from the one before it."""
    marks = np.zeros(len(columns[0]), bool)
    marks[:1] = True
    for column in columns:
        marks[1:] |= column[1:] != column[:-1]
    return marks


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, and where the last one ends."""
    return np.r_[0, np.cumsum(sizes, dtype=np.int64)]


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive items whose sizes fit the budget together. A larger item stands alone."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts or binary values laid end to end, and their offsets. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The inverse of ``flat_bytes``, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def copy_byte_slices(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.LargeBinaryArray:
    """Copies of slices of the bytes, which may overlap."""
    return unflatten_bytes(data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes))


def concat_lists(
    lists: pa.ListArray, picks: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """One list per pair of neighboring offsets: the lists picked between them, concatenated."""
    picked = lists.take(picks)
    return pa.ListArray.from_arrays(picked.offsets.take(offsets), picked.values)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by a key anew, at the first change of key after so many rows."""
    held = []
    for batch in batches:
        batch = pa.concat_batches([*held, batch])
        starts = np.flatnonzero(mark_group_starts(batch[key].to_numpy()))
        done = 0
        while (cut := np.searchsorted(starts, done + rows)) < len(starts):
            yield batch[done : starts[cut]]
            done = starts[cut]
        held = [batch[done:]]
    yield from (batch for batch in held if batch.num_rows)
