"""NumPy helpers for byte-level and word-level processing of Arrow text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays are many times larger than the text, so batches are chunked to this size.
CHUNK_BYTES = 1 << 19
SPACE = 0x20

_ROW_OVERHEAD = 256
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def slabs(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, about ``size`` bytes each. Nulls become empty."""
    texts = texts.fill_null("").cast(pa.string())
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD, dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(cumulative_bytes // size)) + 1
    for start, end in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield texts.slice(start, end - start)


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``func`` to chunks of ``text`` in an Arrow UDF. It must return one value per text."""

    @F.arrow_udf(result_type)
    def apply_to_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in slabs(texts)])

    return apply_to_chunks(F.make_valid_utf8(text))


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's UTF-8 bytes and text offsets, including the final end offset."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_spaced_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`to_utf8`, but append a space to each text so that no word spans two texts."""
    return to_utf8(pc.binary_join_element_wise(texts, "", " "))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


def is_digit(data: np.ndarray) -> np.ndarray:
    return (data >= ord("0")) & (data <= ord("9"))


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes in A-Z, a-z or non-ASCII characters other than common punctuation."""
    lowercased = data | 0x20
    mask = ((lowercased >= ord("a")) & (lowercased <= ord("z"))) | (data >= 0x80)
    # Exclude Latin-1 symbols (U+0080-00BF) and general (U+2000-203F) and CJK (U+3000-303F)
    # punctuation.
    latin1_pos = np.flatnonzero(data == 0xC2)
    punct_pos = np.flatnonzero(((data[:-1] | 1) == 0xE3) & (data[1:] == 0x80))
    mask[
        np.concatenate(
            [latin1_pos, latin1_pos + 1, punct_pos, punct_pos + 1, punct_pos + 2]
        )
    ] = False
    return mask


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def group_into_lists(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> pa.Array:
    """Return one list per group from 0 to ``num_groups - 1``. Values must be sorted by group."""
    offsets = np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


class Words(NamedTuple):
    """Word spans in a chunk. The word indices of text ``t`` start at ``firsts[t]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def find(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> Words:
        """Find runs of bytes where ``word_mask`` is true. Each text's last byte must be false."""
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T
        )
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) // 8
        block_offsets = 8 * ranges(np.zeros_like(block_counts), block_counts)
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        blocks = uint64_view[np.repeat(self.starts, block_counts) + block_offsets]
        blocks &= _LOW_BYTE_MASKS[
            np.minimum(np.repeat(lengths, block_counts) - block_offsets, 8)
        ]
        blocks = splitmix64(blocks) * (block_offsets + 1).astype(np.uint64)
        return np.add.reduceat(blocks, np.cumsum(block_counts) - block_counts)
