"""Toxicity scoring with FTRL-proximal logistic regression on hashed word n-grams and skip-grams.

Features are binary indicators of a gram's presence in the text, so a few abusive words carry the
same weight in a long text as in a short one. Grams keep their full 64-bit hashes: with a small hash
table, every long text would collide with an abusive word's bucket. The L1 penalty leaves a few
hundred non-zero weights, which are broadcast with the task, so scoring is one pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.expressions import aliased_exprs
from gridtally.llm.descent import sigmoid
from gridtally.llm.frames import bounded_sample
from gridtally.llm.ftrl import Ftrl
from gridtally.llm.texts import (
    Words,
    group_into_lists,
    is_digit,
    is_letter,
    map_text_chunks,
    splitmix64,
    slabs,
    to_spaced_utf8,
)
from gridtally.sources.scratch import materialize

# Word offsets relative to a gram's first word: unigrams, bigrams and one-skip bigrams.
GRAM_OFFSETS = ((0,), (0, 1), (0, 2))

_FILTER_SLOTS = 1 << 20
_RANGE_BITS = 8


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model: sorted gram hashes, their weights and the intercept."""

    grams: list[int]
    weights: list[float]
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null or empty text uses the intercept."""
        grams = np.array(self.grams, np.int64)
        weights = np.array(self.weights)
        intercept = self.intercept

        def predict_proba(texts: pa.Array) -> pa.Array:
            feature_indices, text_indices = _lookup_grams(texts, grams)
            return pa.array(
                sigmoid(
                    intercept
                    + np.bincount(text_indices, weights[feature_indices], len(texts))
                )
            )

        return map_text_chunks(predict_proba, "double", text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 16_000,
    max_features: int = 1 << 18,
    min_g_statistic: float = 10.83,
    epochs: int = 8,
    optimizer: Ftrl = Ftrl(),
    seed: int = 42,
) -> ToxicityModel:
    """Fit a model that predicts ``labels`` (``doc_id``, ``toxic``) from only the text of ``docs``.

    Training uses a seeded sample of at most ``max_per_class`` documents per class, reweighted to
    the true class proportions. Feature selection keeps up to ``max_features`` grams with the
    highest log-likelihood ratio (G-test) between the classes, subject to ``min_g_statistic``.

    Labels other than 0 and 1, and labels with no matching document, are ignored. An id with both
    labels is treated as toxic, and duplicate ids are resolved with ``min(text)``. If either class
    has no examples, every text scores the smoothed toxic rate, which is 0.05 if both are empty.
    """
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(*aliased_exprs(label="int(max(toxic))"))
    )
    matched_labels = materialize(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    class_counts = matched_labels.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    if not all(class_counts):
        return ToxicityModel(
            [], [], float(np.log((class_counts[1] + 0.05) / (class_counts[0] + 0.95)))
        )

    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    clean_df, toxic_df = (
        bounded_sample(
            matched_labels.filter(F.col("label") == label),
            sample_key,
            max_per_class,
            count,
        )
        for label, count in enumerate(class_counts)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(clean_df.union(toxic_df)), "doc_id"
    )
    train_df = materialize(
        sampled_docs.groupBy("doc_id", "label").agg(*aliased_exprs(text="min(text)"))
    )
    grams = _select_features(train_df, max_features, min_g_statistic)
    class_weights = [max(count / max_per_class, 1.0) for count in class_counts]
    weights = _train(train_df, grams, class_weights, epochs, optimizer, seed)
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        grams[nonzero].tolist(), weights[nonzero].tolist(), float(weights[-1])
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return rows scoring below ``threshold``, unchanged. Identical texts get the same result."""
    return docs.filter(model.score(F.col("text")) < threshold)


def _select_features(
    train_df: DataFrame, max_features: int, min_g_statistic: float
) -> np.ndarray:
    """Return the sorted hashes of the grams whose counts differ most significantly by class.

    Most grams occur once, so a row-level count would fill the heap and gain nothing from map-side
    aggregation. They are shuffled as arrays instead, one per hash range.
    """
    fraction_expr = (
        "(sum(label * octet_length(text)) + 1) / (sum(octet_length(text)) + 2)"
    )
    toxic_fraction = train_df.selectExpr(f"coalesce({fraction_expr}, 0.5D)").first()[0]

    def score_grams(table: pa.Table) -> pa.Table:
        labels = np.repeat(
            table["label"].to_numpy(), pc.list_value_length(table["grams"]).to_numpy()
        )
        grams, gram_indices = np.unique(
            pc.list_flatten(table["grams"]).to_numpy(), return_inverse=True
        )
        counts = np.bincount(
            2 * gram_indices + labels, minlength=2 * len(grams)
        ).reshape(-1, 2)
        expected = np.outer(counts.sum(axis=1), [1 - toxic_fraction, toxic_fraction])
        g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(
            axis=1
        )
        return pa.table({"gram": grams, "evidence": g_statistic}).filter(
            g_statistic >= min_g_statistic
        )

    hash_ranges = train_df.mapInArrow(
        _grams_by_range, "label int, part long, grams array<long>"
    )
    scored_grams = hash_ranges.groupBy("part").applyInArrow(
        score_grams, "gram long, evidence double"
    )
    top_grams = scored_grams.orderBy(F.desc("evidence"), "gram").limit(max_features)
    return np.sort(top_grams.toArrow()["gram"].to_numpy())


def _train(
    train_df: DataFrame,
    grams: np.ndarray,
    class_weights: list[float],
    epochs: int,
    optimizer: Ftrl,
    seed: int,
) -> np.ndarray:
    """Train the model and return one weight per gram, followed by the intercept.

    FTRL is sequential. The sample is encoded in parallel, and only the feature indices are streamed
    through the single training task, in a different seeded order each epoch.
    """
    intercept_index = len(grams)

    def encode(texts: pa.Array) -> pa.Array:
        feature_indices, text_indices = _lookup_grams(texts, grams)
        return group_into_lists(
            feature_indices.astype(np.int32), text_indices, len(texts)
        )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = (
            (features, label, class_weights[label])
            for batch in batches
            for features, label in zip(
                batch["features"].to_numpy(False), batch["label"].tolist()
            )
        )
        yield pa.record_batch({"weight": optimizer.fit(examples, intercept_index + 1)})

    features = F.array_append(
        map_text_chunks(encode, "array<int>", F.col("text")), intercept_index
    )
    encoded_df = train_df.select(
        "doc_id", "label", features.alias("features")
    ).repartition(1)
    epochs_df = encoded_df.withColumn(
        "epoch", F.expr(f"explode(sequence(1, {epochs}))")
    )
    sorted_df = epochs_df.sortWithinPartitions(
        "epoch", F.xxhash64(F.lit(seed), "epoch", "doc_id")
    )
    return (
        sorted_df.mapInArrow(fit_partition, "weight double")
        .toArrow()["weight"]
        .to_numpy()
    )


def _gram_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every gram of lowercased alphanumeric words."""
    data, offsets = to_spaced_utf8(pc.utf8_lower(texts))
    words = Words.find(data, offsets, is_letter(data) | is_digit(data))
    hashes = words.hashes()
    text_indices = words.owners()
    results = []
    for word_offsets in GRAM_OFFSETS:
        count = max(len(hashes) - word_offsets[-1], 0)
        grams = hashes[:count]
        for offset in word_offsets[1:]:
            grams = (
                splitmix64(grams + np.uint64(offset)) + hashes[offset : offset + count]
            )
        in_same_text = text_indices[:count] == text_indices[word_offsets[-1] :]
        results.append(
            (grams[in_same_text].view(np.int64), text_indices[:count][in_same_text])
        )
    return tuple(map(np.concatenate, zip(*results)))


def _grams_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield gram hashes grouped by chunk, label and hash range, deduplicated within each text."""
    for batch, label in ((batch, label) for batch in batches for label in (0, 1)):
        for texts in slabs(batch["text"].filter(pc.equal(batch["label"], label))):
            hashes, text_indices = _gram_hashes(texts)
            order = np.argsort(hashes, kind="stable")
            hashes = hashes[order]
            text_indices = text_indices[order]
            hashes = hashes[
                (np.diff(text_indices, prepend=-1) != 0)
                | (hashes != np.roll(hashes, 1))
            ]
            range_ids, range_starts = np.unique(
                hashes >> (64 - _RANGE_BITS), return_index=True
            )
            grams = pa.ListArray.from_arrays(
                np.append(range_starts, len(hashes)), hashes
            )
            labels = np.full(len(range_ids), label, np.int32)
            yield pa.record_batch({"label": labels, "part": range_ids, "grams": grams})


def _lookup_grams(texts: pa.Array, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in ``grams`` of each text's distinct grams, and their text indices."""
    hashes, text_indices = _gram_hashes(texts)
    # A lookup table on the low hash bits filters out nearly all grams before the binary search.
    prefilter = np.zeros(_FILTER_SLOTS, bool)
    prefilter[grams & (_FILTER_SLOTS - 1)] = True
    candidates = np.flatnonzero(prefilter[hashes & (_FILTER_SLOTS - 1)])
    positions = np.searchsorted(grams, hashes[candidates], side="right") - 1
    pairs = np.unique(
        (text_indices[candidates] << 32 | positions)[
            grams[positions] == hashes[candidates]
        ]
    )
    return pairs & 0xFFFFFFFF, pairs >> 32
