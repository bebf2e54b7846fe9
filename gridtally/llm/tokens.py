"""Encode whole texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gridtally.llm.texts import SPACE, ranges, slabs, to_utf8

# Each distinct word is encoded once per this many text chunks.
_CACHE_CHUNKS = 80
_BYTES_PER_CALL = 1 << 16
_WORDS_PER_RUN = 64
_PUNCTUATION = ".,;:!?"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Bytes that can never start a whitespace character. Excludes all bytes up to and including space,
# and the UTF-8 lead bytes of U+0085, U+00A0, U+1680, U+2000-205F and U+3000.
_BEGINS_WORD = ~np.isin(np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3])


def read_vocabulary(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Read a tokenizer JSON file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


class TokenEncoder:
    """Produces the same ids as tokenizing each whole text, without adding special tokens.

    Byte-level BPE never merges across word boundaries. For such tokenizers, texts are split into
    words and each distinct word is encoded once, which is several times faster. Other tokenizers
    receive whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._token_bytes = (
            _token_bytes(tokenizer) if _splits_at_words(tokenizer) else None
        )

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[np.ndarray]:
        """Yield the token ids of each text in order. Null text yields an empty array."""
        chunks = chain.from_iterable(map(slabs, batches))
        if self._token_bytes is None:
            return (
                np.array(ids, "<u4")
                for chunk in chunks
                for ids in self._encode_each(chunk)
            )
        return chain.from_iterable(
            map(self._encode_by_word, batched(chunks, _CACHE_CHUNKS))
        )

    def _encode_each(self, texts: pa.Array) -> Iterator[list[int]]:
        for chunk in slabs(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                chunk.tolist(), add_special_tokens=False
            )
            yield from (encoding.ids for encoding in encodings)

    def _encode_by_word(self, texts: Iterable[pa.Array]) -> Iterator[np.ndarray]:
        words, word_offsets_by_chunk = zip(*map(_split_words, texts))
        chunk_offsets = np.cumsum([0, *map(len, words)])
        # Append an empty word to guarantee at least one chunk to read the shared dictionary from.
        words = pa.chunked_array(
            [*words, _to_string_array(np.zeros(0, np.uint8), np.zeros(2))]
        )
        words = words.dictionary_encode()
        pa.default_memory_pool().release_unused()
        ids, token_offsets = self._encode_words(words.chunk(0).dictionary)
        token_counts = np.diff(token_offsets)
        indices = pa.chunked_array([chunk.indices for chunk in words.chunks])
        for (start, end), word_offsets in zip(
            pairwise(chunk_offsets), word_offsets_by_chunk
        ):
            word_ids = indices[start:end].to_numpy()
            lengths = token_counts[word_ids]
            text_starts = np.concatenate([[0], np.cumsum(lengths)])[word_offsets[1:-1]]
            yield from np.split(
                ids[ranges(token_offsets[word_ids], lengths)], text_starts
            )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-word offsets, including the final end offset.

        A word with a leading space can safely follow any other, so such words are encoded in runs.
        """
        data, offsets = to_utf8(words)
        is_run_start = ~_begins_word(data, offsets)[offsets[:-1]]
        is_run_start[::_WORDS_PER_RUN] = True
        runs = _to_string_array(
            data, np.append(offsets[:-1][is_run_start], offsets[-1])
        )
        ids = np.fromiter(chain.from_iterable(self._encode_each(runs)), "<u4")
        return ids, np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    """Check that tokens preserve the input bytes and never span a :func:`_split_words` boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not getattr(tokenizer.model, "continuing_subword_prefix", None)
        and not getattr(tokenizer.model, "end_of_word_suffix", None)
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and not any(
            t.lstrip or t.rstrip or {*t.content} & {*f" \n{_PUNCTUATION}"}
            for t in added_tokens
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token, indexed by token id."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        i: len(t.content.encode())
        for i, t in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int32)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a chunk's words, including leading whitespace, and the per-text word offsets."""
    data, offsets = to_utf8(texts)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = _begins_word(data, offsets)
    is_boundary[1:-1] |= (
        (next_bytes == ord("\n")) & (prev_bytes > SPACE) & (prev_bytes < 0x7F)
    )
    is_boundary[1:-1] |= _IS_LETTER.take(prev_bytes) & _IS_PUNCTUATION.take(next_bytes)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _to_string_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _begins_word(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag positions 0 to ``len(data)`` where a space precedes non-whitespace in the same text."""
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (data[:-1] == SPACE) & _BEGINS_WORD.take(data[1:])
    mask[offsets - 1] = False
    return mask


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )
