"""Language identification using naive Bayes over hashed byte trigrams."""

from __future__ import annotations

import html
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from gridtally.functions.expressions import literal, aliased_exprs
from gridtally.llm.texts import (
    SPACE,
    is_letter,
    matrix_to_lists,
    map_text_chunks,
    slabs,
    to_spaced_utf8,
)

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
MAX_LANGUAGES = 256
UNDETERMINED = "und"

# Smoothing weight of the background trigram distribution, pooled over all languages. It limits
# how much a single foreign word can affect the score.
_BACKGROUND_WEIGHT = 0.05
# Each byte is in three trigrams, which naive Bayes would count as independent evidence.
_OVERLAP = 3


def primary_tag(column: str) -> str:
    """Return SQL for the lowercase primary subtag of a tag such as ``en-GB``, empty if missing."""
    return f"lower(regexp_extract(coalesce({column}, ''), '[A-Za-z]+', 0))"


@dataclass(frozen=True)
class LanguageModel:
    """The log-probability of each trigram bucket, one row per language."""

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> LanguageModel:
        """Fit the model on the trigram counts of each full ``text``, grouped by ``lang``.

        Rows without a language are ignored, and duplicate rows are each counted. If there are no
        labelled rows, the only language is ``und``.
        """
        labelled = docs.selectExpr(f"{primary_tag('lang')} AS lang", "text").filter(
            "lang != ''"
        )
        distinct_langs = (
            labelled.select("lang").distinct().orderBy("lang").limit(MAX_LANGUAGES + 1)
        )
        languages = [row.lang for row in distinct_langs.collect()] or [UNDETERMINED]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"A model tells at most {MAX_LANGUAGES} languages apart")
        num_slots = len(languages) * BUCKETS

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(num_slots, np.int64)
            for batch in batches:
                base_slots = BUCKETS * batch["language"].to_numpy()
                for chunk in slabs(batch["text"]):
                    buckets, offsets = _hash_trigrams(chunk)
                    np.add.at(
                        totals,
                        np.repeat(base_slots[: len(chunk)], np.diff(offsets)) + buckets,
                        1,
                    )
                    base_slots = base_slots[len(chunk) :]
            yield pa.record_batch(
                {"slot": np.flatnonzero(totals), "count": totals[totals > 0]}
            )

        language_index = f"array_position({literal(languages)}, lang) - 1"
        indexed = labelled.select(
            *aliased_exprs(language=language_index, text="make_valid_utf8(text)")
        )
        partial_counts = indexed.mapInArrow(count_trigrams, "slot long, count long")
        totals = (
            partial_counts.groupBy("slot")
            .agg(*aliased_exprs(count="sum(count)"))
            .toArrow()
        )
        counts = np.bincount(totals["slot"], totals["count"], num_slots).reshape(
            -1, BUCKETS
        )
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        background = (frequencies.mean(axis=0) + 1 / BUCKETS) / 2
        smoothed = (
            1 - _BACKGROUND_WEIGHT
        ) * frequencies + _BACKGROUND_WEIGHT * background
        return cls(languages, np.log(smoothed).astype(np.float32))

    def log_likelihoods(self, text: Column) -> Column:
        """Return one log-likelihood per language, shifted so that the most likely scores 0.

        HTML character references are decoded. Text that is null or has no letters scores all zeros.
        """
        log_probs = self.log_probabilities

        def score_texts(texts: pa.Array) -> pa.Array:
            decoded = pa.array(map(html.unescape, texts.to_pylist()), pa.string())
            buckets, offsets = _hash_trigrams(decoded)
            text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
            scores = np.column_stack(
                [
                    np.bincount(text_indices, row[buckets], len(texts))
                    for row in log_probs
                ]
            )
            return matrix_to_lists(
                (scores - scores.max(axis=1, keepdims=True)) / _OVERLAP
            )

        return map_text_chunks(score_texts, "array<double>", text)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and per-text offsets."""
    data, byte_offsets = to_spaced_utf8(pc.utf8_lower(texts))
    letter_mask = is_letter(data)
    data = np.where(letter_mask, data, SPACE).astype(np.uint32)
    trigrams = np.roll(data, 1) << 16 | data << 8 | np.roll(data, -1)
    letter_positions = np.flatnonzero(letter_mask)
    buckets = trigrams[letter_positions] * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)
    return buckets.astype(np.intp), np.searchsorted(letter_positions, byte_offsets)
