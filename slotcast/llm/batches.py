"""Helpers for size-bounded Arrow batches and ragged arrays (flat values plus row offsets)."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Fixed per-row overhead, so that batches of empty strings are also bounded.
_ROW_OVERHEAD_BYTES = 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values in ``keys``, which must not be empty."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_ranges_by_cost(costs: np.ndarray, max_cost: int) -> Iterable[tuple[int, int]]:
    """Split items into consecutive index ranges, each costing at most ``max_cost`` plus its last item."""
    return (
        pairwise(get_run_offsets(lengths_to_offsets(costs)[:-1] // max_cost).tolist())
        if len(costs)
        else ()
    )


def estimate_row_bytes(batch: pa.RecordBatch, *columns: str) -> np.ndarray:
    """Return each row's total byte length across the text ``columns``, which must not contain nulls."""
    return sum(
        pc.binary_length(batch[name]).to_numpy().astype(np.int64) for name in columns
    )


def iter_rows(batches: Batches) -> Iterator[pa.StructScalar]:
    """Yield rows one at a time. Intended for tables where each row holds a large block of data."""
    for batch in batches:
        yield from batch.to_struct_array()


def rebatch_by_cost(
    batches: Batches, cost_fn: Callable[[pa.RecordBatch], np.ndarray], max_cost: int
) -> Batches:
    """Regroup rows into batches costing at most ``max_cost`` plus their last row, regardless of input batching."""
    pending, total_cost = [], 0
    for batch in batches:
        cum_costs = total_cost + lengths_to_offsets(cost_fn(batch))
        for start, end in (
            pairwise(get_run_offsets(cum_costs[:-1] // max_cost).tolist())
            if len(batch)
            else ()
        ):
            pending.append(batch.slice(start, end - start))
            if cum_costs[end] // max_cost > cum_costs[start] // max_cost:
                yield pa.concat_batches(pending)
                pending = []
        total_cost = cum_costs[-1]
    if pending:
        yield pa.concat_batches(pending)


def rebatch_by_bytes(batches: Batches, *columns: str, size: int = 2**20) -> Batches:
    """Split batches on row boundaries into slices holding about ``size`` bytes of the text ``columns``."""
    for batch in batches:
        for start, end in split_ranges_by_cost(
            estimate_row_bytes(batch, *columns) + _ROW_OVERHEAD_BYTES, size
        ):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks, and NumPy cannot reuse memory retained by Arrow's pool.
    pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Batches,
    key: str,
    cost_fn: Callable[[pa.RecordBatch], np.ndarray],
    max_cost: int,
) -> Batches:
    """Rebatch rows sorted by the integer ``key`` to about ``max_cost`` per batch, never splitting a group.

    ``cost_fn`` returns the cost of each row. Packing many small groups into one batch amortizes
    the call overhead that ``applyInArrow`` would incur per group.
    """
    for batch in _align_batches_to_groups(batches, key):
        group_offsets = get_run_offsets(batch[key].to_numpy())
        for start, end in split_ranges_by_cost(
            np.diff(lengths_to_offsets(cost_fn(batch))[group_offsets]), max_cost
        ):
            yield batch.slice(
                group_offsets[start], group_offsets[end] - group_offsets[start]
            )


def _align_batches_to_groups(batches: Batches, key: str) -> Batches:
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)
