"""Word and character shingling, and MinHash signatures.

The shingles of a batch of texts are a flat array of 64-bit hashes plus each text's start offset.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txfeatures.llm.batches import (
    flatten_code_points,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from txfeatures.llm.hashing import (
    mix64,
    hash_spans,
    find_token_bounds,
    hash_windows,
    find_window_starts,
)

Shingles = tuple[np.ndarray, np.ndarray]

_EMPTY = np.iinfo(np.uint32).max


def word_shingles(texts: pa.Array, width: int) -> Shingles:
    """Return hashed shingles of ``width`` lowercase words, split on ASCII whitespace."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    starts, lengths = find_token_bounds(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    return _hash_shingles(
        hash_spans(data, starts, lengths), np.searchsorted(starts, offsets), width
    )


def character_shingles(texts: pa.Array, width: int) -> Shingles:
    """Return hashed shingles of ``width`` lowercase characters."""
    return _hash_shingles(*flatten_code_points(pc.utf8_lower(texts)), width)


def _hash_shingles(values: np.ndarray, offsets: np.ndarray, width: int) -> Shingles:
    """Hash windows of ``width`` values. Shorter texts are padded to one; empty texts have none."""
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(
        np.where(lengths, np.maximum(lengths, width), 0)
    )
    if padded_offsets[-1] > len(values):
        padded = np.zeros(padded_offsets[-1], values.dtype)
        padded[concat_ranges(padded_offsets[:-1], lengths)] = values
        values = padded
    starts, counts = find_window_starts(padded_offsets, width)
    return hash_windows(values, width).take(starts), lengths_to_offsets(counts)


def distinct_shingles(hashes: np.ndarray, offsets: np.ndarray) -> Shingles:
    """Sort and deduplicate the shingles of each text."""
    hashes = hashes.copy()
    for begin, end in pairwise(offsets.tolist()):
        hashes[begin:end].sort()
    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return hashes.take(run_starts[:-1]), np.searchsorted(run_starts, offsets)


class MinHasher:
    """One-permutation MinHash: computes ``size`` signature values with one hash per shingle.

    Shingles are partitioned into ``size`` bins, each keeping its minimum. An empty bin copies the
    first non-empty bin in its own random probe order (Shrivastava, "Optimal Densification for Fast
    and Accurate Minwise Hashing", 2017), so its collision probability equals the Jaccard similarity.
    """

    def __init__(self, size: int):
        self.size = size
        random_keys = mix64(np.arange(1, size * size + 1, dtype=np.uint64)).reshape(
            size, size
        )
        self._lenders = (np.argsort(random_keys, axis=0) - np.arange(size)).astype(
            np.int16
        )

    def sign(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature of 32-bit values per text; meaningless if it has no shingles."""
        counts = np.diff(offsets)
        min_hashes = np.full(len(counts) * self.size, _EMPTY, np.uint32)
        bins = ((hashes >> 32) * np.uint64(self.size) >> 32).view(np.int64)
        bins += np.repeat(np.arange(len(counts)) * self.size, counts)
        np.minimum.at(min_hashes, bins, hashes.astype(np.uint32) >> 1)

        min_hashes.reshape(-1, self.size)[counts == 0] = 0
        signatures = min_hashes.copy()
        empty_indices = np.flatnonzero(min_hashes == _EMPTY)
        bins = empty_indices % self.size
        for probe_offsets in self._lenders:
            if not len(empty_indices):
                break
            signatures[empty_indices] = probed = min_hashes.take(
                empty_indices + probe_offsets.take(bins)
            )
            still_empty = np.flatnonzero(probed == _EMPTY)
            empty_indices = empty_indices.take(still_empty)
            bins = bins.take(still_empty)
        return signatures.reshape(-1, self.size)
