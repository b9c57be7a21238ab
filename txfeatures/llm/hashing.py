"""Vectorised 64-bit hashing of tokens and sliding windows over a batch of texts."""

import numpy as np

from txfeatures.llm.batches import lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 values with full avalanche."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def keep_first_bytes(values: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    """Shift out all but the first ``num_bytes`` bytes of each ``sliding_uint64`` value."""
    return values << np.asarray(64 - 8 * np.minimum(num_bytes, 8)).astype(np.uint64)


def find_token_bounds(
    token_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of True runs in ``token_mask``, split at text boundaries."""
    continues_token = np.zeros(len(token_mask) + 1, bool)
    continues_token[1:-1] = token_mask[1:] & token_mask[:-1]
    continues_token[offsets] = False
    starts = np.flatnonzero(token_mask & ~continues_token[:-1])
    return starts, np.flatnonzero(token_mask & ~continues_token[1:]) + 1 - starts


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span. Spans must be non-empty."""
    words = sliding_uint64(data)
    hashes = mix64(
        keep_first_bytes(words[starts], lengths)
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_counts = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_words = keep_first_bytes(
            words[starts[span_idx] + offsets], lengths[span_idx] - offsets
        )
        tail_words = mix64(tail_words - offsets.astype(np.uint64) * GOLDEN_GAMMA)
        hashes[long_spans] += np.add.reduceat(
            tail_words, lengths_to_offsets(tail_counts)[:-1]
        )
    return hashes


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` values starting at each position, zero-padded at the end."""
    padded = np.zeros(len(values) + width, np.uint64)
    padded[: len(values)] = values
    hashes = np.full(len(values), width, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + len(values)]
    return mix64(hashes)


def find_window_starts(
    offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts of windows that fit within one text, and the window count per text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), counts
