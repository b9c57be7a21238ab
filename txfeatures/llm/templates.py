"""Normalise texts into templates, with typed placeholders for numbers, names and units.

Case and punctuation are dropped. A capitalised word is a name unless it is a known common word.
"""

from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa

from txfeatures.llm.batches import (
    flatten_code_points,
    lengths_to_offsets,
    concat_ranges,
)
from txfeatures.llm.hashing import mix64, hash_spans, find_token_bounds, hash_windows

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money and more. Each may also take a plural s.
UNIT_WORDS = """
    mm cm km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches foot feet ft yard mile acre hectare mph
    mg kg milligram gram kilogram ton tonne ounce oz pound lb
    ml milliliter liter millilitre litre gallon quart pint cup
    sec second min minute hr hour day week month year
    cent dollar euro yen rupee usd eur gbp
    percent degree celsius fahrenheit kelvin watt volt joule calorie kb mb gb
""".split()
UNIT_SYMBOLS = "$€£¥%°"
UNIT_LETTERS = "mgl"

# Separators allowed between the digits of a single number.
_NUMBER_SEPARATORS = ".,:/"

# Kana and Han characters are written without spaces, so each one is treated as a word.
_CJK_RANGE = (0x3040, 0xA000)

_LETTER = 1
_UPPER = 2
_DIGIT = 4
_ALONE = 8
_MARK = 16
_ADJOINS = 32
_UNICODE_PLANE_SIZE = 1 << 16
_KIND_MASK = np.uint64(3)


class TokenKind(IntEnum):
    """Token type, encoded in the lowest two bits of the token's value."""

    WORD = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3


@dataclass(frozen=True)
class Tokens:
    """Hashed token ``values`` for a batch of texts, with the start offset of each text."""

    values: np.ndarray
    offsets: np.ndarray

    def window_keys(self, width: int) -> np.ndarray:
        """Return the template hash of each sliding window of ``width`` tokens.

        A window that is mostly placeholders, such as a table row, would match every window of the
        same shape. It is hashed with its actual values instead, so it only matches word for word.
        """
        kinds = self.values & _KIND_MASK
        keys = hash_windows(np.where(kinds, mix64(kinds), self.values), width)
        slot_offsets = lengths_to_offsets(kinds > 0)
        generic_windows = np.flatnonzero(
            2 * (slot_offsets[width:] - slot_offsets[:-width]) > width
        )
        if len(generic_windows):
            keys[generic_windows] = hash_windows(self.values, width)[generic_windows]
        return keys.view(np.int64)

    def slots(self, starts: np.ndarray, width: int) -> pa.ListArray:
        """Return the token values that fill the placeholders of each window."""
        values = self.values[concat_ranges(starts, np.full(len(starts), width))]
        is_placeholder = (values & _KIND_MASK) > 0
        offsets = lengths_to_offsets(is_placeholder)[::width].astype(np.int32)
        return pa.ListArray.from_arrays(offsets, values[is_placeholder].view(np.int64))


class Canonicaliser:
    """Tokenises texts. ``common_words`` holds the hashes of words never treated as names."""

    def __init__(self, common_words: np.ndarray = np.zeros(0, np.uint64)):
        characters = [chr(code_point) for code_point in range(_UNICODE_PLANE_SIZE)]
        self._classes = np.array(
            [_classify_character(char) for char in characters] + [_LETTER], np.uint8
        )
        self._folded = np.array(
            [ord(char.lower()[0]) for char in characters], np.uint16
        )
        self._ordinary = np.unique(np.append(common_words, np.uint64(0)))

        units = [*UNIT_WORDS, *UNIT_SYMBOLS, *UNIT_LETTERS]
        vocab = [*NUMBER_WORDS, *units, *(f"{unit}s" for unit in UNIT_WORDS)]
        canonical_values = self._words(pa.array([*NUMBER_WORDS, *units, *UNIT_WORDS]))[
            0
        ]
        canonical_values[: len(NUMBER_WORDS)] |= np.uint64(TokenKind.NUMBER)
        canonical_values[len(NUMBER_WORDS) :] |= np.uint64(TokenKind.UNIT)
        self._listed, order = np.unique(
            self._words(pa.array(vocab))[0], return_index=True
        )
        self._meant = canonical_values[order]
        self._maybe_listed = np.zeros(_UNICODE_PLANE_SIZE, bool)
        self._maybe_listed[self._listed >> 48] = True

    def lower_case_words(self, texts: pa.Array) -> np.ndarray:
        values, classes, _ = self._words(texts)
        return values[classes & (_UPPER | _DIGIT) == 0]

    def tokens(self, texts: pa.Array) -> Tokens:
        """Tokenise texts, merging names one space apart (e.g. first and last name) into a token."""
        values, classes, offsets = self._words(texts)
        candidates = np.flatnonzero(
            self._maybe_listed.take((values >> 48).view(np.int64))
        )
        vocab_indices, in_vocab = _search_sorted(self._listed, values[candidates])
        values[candidates[in_vocab]] = self._meant[vocab_indices[in_vocab]]
        values[np.flatnonzero(classes & _DIGIT)] |= np.uint64(TokenKind.NUMBER)

        names = np.flatnonzero(classes & _UPPER)
        names = names[
            (values[names] & _KIND_MASK == 0)
            & ~_search_sorted(self._ordinary, values[names])[1]
        ]
        values[names] |= np.uint64(TokenKind.NAME)
        continuations = names[1:][
            (np.diff(names) == 1) & (classes[names[1:]] & _ADJOINS > 0)
        ]
        continuations = continuations[~_search_sorted(offsets, continuations)[1]]
        return Tokens(
            np.delete(values, continuations),
            offsets - np.searchsorted(continuations, offsets),
        )

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word hashes, the class of each word's first character, and per-text offsets."""
        code_points, offsets = flatten_code_points(texts)
        classes = self._classes.take(code_points, mode="clip")
        in_token = (classes & (_LETTER | _DIGIT | _ALONE)).astype(bool)

        after_digit = np.flatnonzero(classes[:-1] == _DIGIT) + 1
        separators = after_digit[classes[after_digit] == _MARK]
        separators = separators[
            ~_search_sorted(offsets, separators)[1]
            & ~_search_sorted(offsets, separators + 1)[1]
        ]
        in_token[separators[classes[separators + 1] == _DIGIT]] = True
        standalone = np.flatnonzero(classes == _ALONE)
        units = after_digit[classes[after_digit] & _LETTER > 0]
        starts, lengths = find_token_bounds(
            in_token, np.concatenate([offsets, standalone, standalone + 1, units])
        )

        lowercased = self._folded.take(code_points, mode="wrap").view(np.uint8)
        values = hash_spans(lowercased, 2 * starts, 2 * lengths) & ~_KIND_MASK
        classes = classes[starts]
        classes[1:] |= (np.diff(starts) == lengths[:-1] + 1) * np.uint8(_ADJOINS)
        return values, classes, np.searchsorted(starts, offsets)


def _classify_character(character: str) -> int:
    if character in UNIT_SYMBOLS or _CJK_RANGE[0] <= ord(character) < _CJK_RANGE[1]:
        return _ALONE
    if character.isdecimal():
        return _DIGIT
    if character.isalnum():
        return _LETTER | _UPPER * character.isupper()
    return _MARK * (character in _NUMBER_SEPARATORS)


def _search_sorted(
    table: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return clipped insertion indices and a membership mask for a sorted, non-empty table."""
    indices = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return indices, table[indices] == values
