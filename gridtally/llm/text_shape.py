"""Document-level text shape features for any space-delimited script. No word list is required."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from gridtally.llm.texts import (
    Words,
    is_digit,
    is_letter,
    is_space,
    matrix_to_lists,
    map_text_chunks,
    splitmix64,
    to_spaced_utf8,
)

MEASURES = (
    "capital_letters",
    "digits",
    "symbols",
    "sentence_marks",
    "exclamations",
    "line_breaks",
    "words_without_letters",
    "overlong_words",
    "stuttered_words",
    "repeated_phrases",
    "repeated_lines",
    "brevity",
)

_OVERLONG_BYTES = 30
# Added to each ratio's denominator so that one unusual character can't dominate a very short text.
_LENGTH_SMOOTHING = 10


def text_shape_measures(text: Column) -> Column:
    """Compute ``MEASURES`` as an array of ratios from 0 to 1. Null text is treated as empty."""
    return map_text_chunks(_compute_measures, "array<float>", text)


def _compute_measures(texts: pa.Array) -> pa.Array:
    data, offsets = to_spaced_utf8(texts)
    letter_mask = is_letter(data)
    digit_mask = is_digit(data)
    non_space_mask = ~is_space(data)
    words = Words.find(data, offsets, non_space_mask)
    hashes = words.hashes()
    text_indices = words.owners()
    line_mask = data != ord("\n")
    line_mask[offsets[1:] - 1] = False
    lines = Words.find(data, offsets, line_mask)

    def match_any(characters: bytes) -> np.ndarray:
        return np.logical_or.reduce([data == character for character in characters])

    def byte_ratios(mask: np.ndarray) -> np.ndarray:
        return _smoothed_ratios(mask, offsets)

    def word_ratios(mask: np.ndarray) -> np.ndarray:
        return _smoothed_ratios(mask, words.firsts)

    def lag_hashes(lag: int) -> np.ndarray:
        """Return the hash of the word ``lag`` positions earlier in the same text, or 0 if none."""
        in_same_text = np.arange(len(hashes)) - lag >= words.firsts[text_indices]
        return np.roll(hashes, lag) * in_same_text

    punctuation_mask = match_any(b".,;:'\"()-")
    exclamation_mask = match_any(b"!?")
    trigram_hashes = (
        hashes + np.uint64(3) * lag_hashes(1) + np.uint64(5) * lag_hashes(2)
    )
    measures = [
        byte_ratios((data >= ord("A")) & (data <= ord("Z"))),
        byte_ratios(digit_mask),
        byte_ratios(
            non_space_mask
            & ~(letter_mask | digit_mask | punctuation_mask | exclamation_mask)
        ),
        byte_ratios(punctuation_mask),
        byte_ratios(exclamation_mask),
        byte_ratios(data == ord("\n")),
        word_ratios(~np.logical_or.reduceat(letter_mask, words.starts)),
        word_ratios(words.ends - words.starts > _OVERLONG_BYTES),
        word_ratios(hashes == lag_hashes(1)),
        _duplicate_ratios(trigram_hashes, words),
        _duplicate_ratios(lines.hashes(), lines),
        _LENGTH_SMOOTHING / (_LENGTH_SMOOTHING + pc.binary_length(texts).to_numpy()),
    ]
    return matrix_to_lists(np.column_stack(measures).astype(np.float32))


def _smoothed_ratios(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / (
        np.diff(offsets) + _LENGTH_SMOOTHING
    )


def _duplicate_ratios(hashes: np.ndarray, spans: Words) -> np.ndarray:
    """Return the smoothed fraction of each text's hashes that duplicate an earlier one in it."""
    keys = np.sort(spans.owners() << 44 | (splitmix64(hashes) >> 20).astype(np.int64))
    return _smoothed_ratios(np.diff(keys, prepend=-1) == 0, spans.firsts)
