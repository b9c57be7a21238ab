"""Character-level interpolated Kneser-Ney models, stored as sorted arrays of n-gram hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from txfeatures.llm.batches import (
    flatten_code_points,
    lengths_to_offsets,
    slice_batches,
)
from txfeatures.llm.hashing import GOLDEN_GAMMA, mix64, hash_windows, find_window_starts

# Unigrams are interpolated with a uniform distribution over an alphabet of this size.
_ALPHABET_SIZE = 1 << 16

_NGRAM_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class NGrams:
    """Dictionary-encoded n-grams: ``at`` maps each text position to a row of ``distinct``."""

    distinct: np.ndarray
    at: np.ndarray
    offsets: np.ndarray


def extract_ngrams(texts: pa.Array, order: int) -> NGrams:
    """Extract one n-gram per character plus one for the end of each text, padding with spaces.

    Case and whitespace are normalised because they do not help identify the language.
    """
    # Encode small slices first, then merge only their distinct n-grams, to keep the arrays small.
    slices = slice_batches(
        [pa.record_batch({"text": texts.cast(pa.string())})], "text", _NGRAM_SLICE_BYTES
    )
    parts = [_extract_slice_ngrams(part["text"], order) for part in slices]
    candidates = np.concatenate([part.distinct for part in parts])
    unique_idx, codes = _factorize_hashes(_hash_rows(candidates))
    part_offsets = lengths_to_offsets([len(part.distinct) for part in parts])
    merged_codes = np.concatenate(
        [codes[offset:].take(part.at) for offset, part in zip(part_offsets, parts)]
    )
    counts = np.concatenate([np.diff(part.offsets) for part in parts])
    return NGrams(candidates[unique_idx], merged_codes, lengths_to_offsets(counts))


def _extract_slice_ngrams(texts: pa.Array, order: int) -> NGrams:
    normalized = pc.binary_join(pc.utf8_split_whitespace(pc.utf8_lower(texts)), " ")
    code_points, offsets = flatten_code_points(
        pc.binary_join_element_wise(" " * (order - 1), normalized, " ", "")
    )
    starts, counts = find_window_starts(offsets, order)
    unique_idx, codes = _factorize_hashes(hash_windows(code_points, order)[starts])
    return NGrams(
        sliding_window_view(code_points, order)[starts[unique_idx]],
        codes,
        lengths_to_offsets(counts),
    )


def _factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct hash, and the dictionary code of every input hash."""
    encoded = pc.dictionary_encode(pa.array(hashes))
    codes = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[codes] = np.arange(len(codes))
    return unique_idx, codes


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = hashes * GOLDEN_GAMMA + column
    return mix64(hashes)


@dataclass(frozen=True)
class _SortedLookupTable:
    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights per order, unigrams first."""

    levels: tuple[tuple[_SortedLookupTable, _SortedLookupTable], ...]

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Estimate a model from distinct highest-order n-grams, given as rows of code points.

        Lower orders use continuation counts: the number of distinct preceding characters.
        """
        levels = []
        while ngrams.shape[1]:
            n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
            discount = np.clip((n1 + 1) / (n1 + 2 * n2 + 2), 0.1, 0.9)
            contexts, context_idx = np.unique(
                _hash_rows(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_idx, counts)
            discounted_probs = ((counts - discount) / totals[context_idx]).astype(
                np.float32
            )
            backoff_weights = (discount * np.bincount(context_idx) / totals).astype(
                np.float32
            )
            hashes = _hash_rows(ngrams)
            sort_idx = np.argsort(hashes)
            prob_table = _SortedLookupTable(
                hashes[sort_idx], discounted_probs[sort_idx]
            )
            levels.append((prob_table, _SortedLookupTable(contexts, backoff_weights)))

            suffixes = _hash_rows(ngrams[:, 1:])
            _, unique_idx, counts = np.unique(
                suffixes, return_index=True, return_counts=True
            )
            ngrams = ngrams[unique_idx, 1:]
        return cls(tuple(reversed(levels)))

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        return self._interpolated(_Lookups(ngrams))

    def _interpolated(self, lookups: "_Lookups") -> np.ndarray:
        probs = 1 / _ALPHABET_SIZE
        for (prob_table, backoff_table), (suffixes, contexts, suffix_idx) in zip(
            self.levels, lookups.levels
        ):
            discounted_probs = prob_table.get(suffixes, 0.0)
            backoff_weights = backoff_table.get(contexts, 1.0)
            probs = (
                discounted_probs[suffix_idx]
                + backoff_weights[suffix_idx].astype(np.float64) * probs
            )
        return probs


class _Lookups:
    """Lookup keys shared by all models: the distinct suffixes and their contexts for each order."""

    def __init__(self, ngrams: np.ndarray):
        self.levels = []
        for order in range(1, ngrams.shape[1] + 1):
            suffixes, unique_idx, suffix_idx = np.unique(
                _hash_rows(ngrams[:, -order:]), return_index=True, return_inverse=True
            )
            self.levels.append(
                (suffixes, _hash_rows(ngrams[unique_idx, -order:-1]), suffix_idx)
            )


def compute_cross_entropies(models: list[CharacterModel], ngrams: NGrams) -> np.ndarray:
    """Return cross-entropy in bits per character, with a row per text and a column per model."""
    lookups = _Lookups(ngrams.distinct)
    bits_by_model = (-np.log2(model._interpolated(lookups)) for model in models)
    totals = [
        np.add.reduceat(bits.take(ngrams.at), ngrams.offsets[:-1])
        for bits in bits_by_model
    ]
    return np.column_stack(totals) / np.diff(ngrams.offsets)[:, None]
