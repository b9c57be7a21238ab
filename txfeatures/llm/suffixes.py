"""Suffix array construction for one task's portion of a corpus, using two-stage sorting.

Following Itoh and Tanaka (1999), only S-type suffixes (those smaller than the next suffix) are
sorted directly. The order of the remaining L-type suffixes is induced in one scan of the buckets.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from txfeatures.llm.batches import find_run_starts, iter_run_bounds
from txfeatures.llm.hashing import sliding_uint64

# Target number of suffix bytes to copy per comparison step.
_COMPARED_BYTES = 8 << 20


def find_repeated_starts(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted ``starts`` whose first ``length`` bytes also occur at another start."""
    # Padding adds an S-type suffix after the last byte, which the induced sort needs as a sentinel.
    padded = np.concatenate([data, np.uint8([0]), np.full(length + 8, 255, np.uint8)])
    order = build_suffix_array(padded, starts, length)
    matches = np.flatnonzero(compute_lcp_array(padded, order, length) == length)
    is_repeated = np.zeros(len(data), bool)
    is_repeated[order[matches]] = is_repeated[order[matches + 1]] = True
    return np.flatnonzero(is_repeated)


def build_suffix_array(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return ``starts`` sorted by the first ``depth`` bytes of each suffix.

    The last start must be followed by an S-type suffix of at least ``depth`` bytes.
    """
    is_requested = np.zeros(len(data), bool)
    is_requested[starts] = True
    is_s_type = _is_s_type(data)

    # An L-type suffix is induced from its successor, so include all suffixes up to the next S-type.
    positions = np.arange(len(data), dtype=np.int32)
    last_requested = np.maximum.accumulate(np.where(is_requested, positions, -1))
    is_needed = is_requested.copy()
    is_needed[1:] |= (
        last_requested[1:]
        > np.maximum.accumulate(np.where(is_s_type, positions, -1))[:-1]
    )

    sorted_s_type = _sort_directly(data, np.flatnonzero(is_needed & is_s_type), depth)
    order = _induced_sort(data, sorted_s_type, is_needed & ~is_s_type)
    return order[is_requested[order]]


def compute_lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the common prefix lengths of adjacent suffixes in ``order``, capped at ``depth``."""
    lcp = np.zeros(max(len(order) - 1, 0), np.int32)
    offset = 0
    for limit in sorted({min(16, depth), depth}):
        windows = sliding_window_view(data[offset:], limit - offset)
        unresolved = np.flatnonzero(lcp == offset)
        for pairs in np.array_split(
            unresolved, len(unresolved) * limit // _COMPARED_BYTES + 1
        ):
            differs = windows[order[pairs]] != windows[order[pairs + 1]]
            mismatch = differs.argmax(axis=1)
            lcp[pairs] = np.where(
                differs[np.arange(len(pairs)), mismatch], offset + mismatch, limit
            )
        offset = limit
    return lcp


def _is_s_type(data: np.ndarray) -> np.ndarray:
    """Return whether each suffix is smaller than the next, based on the first differing byte."""
    starts = find_run_starts(data)
    values = data[starts]
    return np.repeat(
        np.append(values[:-1] < values[1:], False), np.diff(starts, append=len(data))
    )


def _sort_directly(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first eight bytes, then break ties in memory-bounded steps."""
    prefixes = sliding_uint64(data)[starts].byteswap()
    by_prefix = np.argsort(prefixes)
    order = starts[by_prefix]
    prefixes = prefixes[by_prefix]
    tied_with_previous = np.zeros(len(order) + 1, bool)
    tied_with_previous[1:-1] = prefixes[1:] == prefixes[:-1]

    offset = 8
    while offset < depth and tied_with_previous.any():
        tied = np.flatnonzero(tied_with_previous[:-1] | tied_with_previous[1:])
        step = min(depth - offset, max(8, _COMPARED_BYTES // len(tied)))
        group_ids = (
            np.cumsum(~tied_with_previous[tied])
            .astype(">u4")
            .view(np.uint8)
            .reshape(-1, 4)
        )
        keys = np.hstack(
            [group_ids, sliding_window_view(data, step)[order[tied] + offset]]
        )
        by_key = np.argsort(keys.view(f"V{step + 4}").ravel(), kind="stable")
        order[tied] = order[tied[by_key]]
        offset += step
        if offset < depth:
            keys = keys[by_key]
            tied_with_previous[tied[1:]] = (keys[1:] == keys[:-1]).all(axis=1)
    return order


def _induced_sort(
    data: np.ndarray, sorted_s_type: np.ndarray, is_l_type: np.ndarray
) -> np.ndarray:
    """Scan buckets in ascending order, queueing each L-type predecessor in its own bucket.

    Within a bucket, all L-type suffixes precede the S-type suffixes.
    """
    queues: list[list[np.ndarray]] = [[] for _ in range(256)]
    bounds = np.searchsorted(data[sorted_s_type], np.arange(257))
    sorted_chunks = [sorted_s_type[:0]]

    def scan(suffixes: np.ndarray) -> None:
        sorted_chunks.append(suffixes)
        predecessors = suffixes - 1
        predecessors = predecessors[is_l_type[predecessors]]
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        buckets = data[predecessors]
        for begin, end in iter_run_bounds(buckets):
            queues[buckets[begin]].append(predecessors[begin:end])

    for byte, queue in enumerate(queues):
        while queue:
            pending = np.concatenate(queue)
            queue.clear()
            scan(pending)
        if bounds[byte] < bounds[byte + 1]:
            scan(sorted_s_type[bounds[byte] : bounds[byte + 1]])
    return np.concatenate(sorted_chunks)
