"""Gradient-boosted trees that classify candidate spans, trained with MLlib and applied as SQL."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.expressions import literal, aliased_exprs, over, struct_of
from gridtally.llm.pii_formats import (
    FEATURES,
    CANDIDATE_GENERATORS,
    HINTS,
    PII_KINDS,
    SpanMatcher,
)
from gridtally.llm.spans import matches
from gridtally.sources.scratch import materialize

# One of these folds is held out from training to calibrate the thresholds.
_CALIBRATION_FOLDS = 4


def with_hints(df: DataFrame, text: str) -> DataFrame:
    """Add the prefilter columns required by the expressions from :func:`found`."""
    return df.select(
        "*",
        *aliased_exprs(
            **{name: predicate.format(text) for name, predicate in HINTS.items()}
        ),
    )


def found(matcher: SpanMatcher, text: str, **fields: str) -> str:
    """Build SQL for a matcher's spans, with extra ``fields`` computed from each match ``m``."""
    span = struct_of(
        kind=literal(matcher.kind), start="m.start", stop="m.stop", **fields
    )
    valid_matches = (
        f"filter({matches(text, matcher.pattern, matcher.hint)}, m -> {matcher.check})"
    )
    return f"transform({valid_matches}, m -> {span})"


def candidate_spans(text: str) -> str:
    """Build SQL for all candidate spans and their ``features``; feature 0 encodes the PII kind."""
    context = {name: f"m.{name}" for name in ("value", "before", "after")}
    candidates = ", ".join(
        found(generator, text, **context) for generator in CANDIDATE_GENERATORS
    )
    feature_exprs = [
        f"array_position({literal(PII_KINDS)}, m.kind)",
        *FEATURES.values(),
    ]
    features = f"array({', '.join(f'double({expr})' for expr in feature_exprs)})"
    span = struct_of(kind="m.kind", start="m.start", stop="m.stop", features=features)
    return f"transform(concat({candidates}), m -> {span})"


@dataclass(frozen=True)
class PiiModel:
    """A SQL expression for the probability that candidate ``c`` is PII, and per-kind thresholds."""

    probability: str
    thresholds: dict[str, float]

    def accepted(self, text: str) -> str:
        """Build SQL for the candidate spans whose ``score`` meets the threshold for their kind."""
        span = struct_of(
            kind="c.kind", start="c.start", stop="c.stop", score=self.probability
        )
        meets_threshold = " OR ".join(
            f"s.kind = {literal(kind)} AND s.score >= {literal(threshold)}"
            for kind, threshold in self.thresholds.items()
        )
        return f"filter(transform({candidate_spans(text)}, c -> {span}), s -> {meets_threshold or 'false'})"


def fit_pii(
    examples: DataFrame,
    max_examples: int = 100_000,
    trees: int = 12,
    max_depth: int = 6,
    false_positive_cost: float = 2.0,
    seed: int = 42,
) -> PiiModel:
    """Train the classifier on texts with ground-truth ``spans`` (``kind``, ``start``, ``stop``).

    A candidate is positive if it exactly matches a ground-truth span. At most ``max_examples``
    candidates are used. A quarter of the texts is held out to select the lowest-cost threshold per
    kind, where one false positive costs ``false_positive_cost`` false negatives. Null texts and
    spans are treated as empty. A kind with no examples, or no net gain at any threshold, gets no
    threshold and adds no spans.
    """
    hinted_df = with_hints(examples.select("text", "spans"), "text")
    candidates_df = hinted_df.selectExpr(
        "text", "spans", f"explode_outer({candidate_spans('text')}) AS c"
    )
    is_exact_match = (
        "exists(spans, s -> s.kind = c.kind AND s.start = c.start AND s.stop = c.stop)"
    )
    labelled_df = candidates_df.filter("c IS NOT NULL").select(
        "c",
        *aliased_exprs(
            label=f"double({is_exact_match} IS TRUE)", draw=f"xxhash64({seed}, text)"
        ),
    )
    sample_df = materialize(labelled_df.orderBy("draw", "c").limit(max_examples))
    is_held_out = F.pmod("draw", F.lit(_CALIBRATION_FOLDS)) == 0
    train_df = sample_df.filter(~is_held_out).withColumn(
        "features", array_to_vector("c.features")
    )
    if train_df.isEmpty():
        return PiiModel("0D", {})
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=0.3, minInstancesPerNode=3
    )
    probability = _ensemble_to_sql(
        classifier.setSeed(seed).setCheckpointInterval(-1).fit(train_df)
    )
    scored_df = sample_df.filter(is_held_out).selectExpr(
        "c.kind", "label", _wrap_in_lambda(probability)
    )
    return PiiModel(probability, _select_thresholds(scored_df, false_positive_cost))


def _wrap_in_lambda(probability: str) -> str:
    """Wrap the trees in a lambda so they are interpreted, avoiding an oversized codegen method."""
    return f"transform(array(c), c -> {probability})[0] AS score"


def _select_thresholds(
    scored_df: DataFrame, false_positive_cost: float
) -> dict[str, float]:
    """Select the threshold that maximises net gain per kind, midway between adjacent scores."""
    gains_df = scored_df.groupBy("kind", "score").agg(
        *aliased_exprs(
            gain=f"sum(IF(label = 1, 1, -{literal(float(false_positive_cost))}))"
        )
    )
    score_window = over(["kind"], "score DESC")
    thresholds_df = gains_df.select(
        "kind",
        *aliased_exprs(
            gain=f"sum(gain) {score_window}",
            cut=f"(score + lead(score, 1, 0D) {score_window}) / 2",
        ),
    )
    best_df = (
        thresholds_df.filter("gain > 0")
        .groupBy("kind")
        .agg(F.expr("max(struct(gain, cut)).cut"))
    )
    return dict(sorted(best_df.collect()))


def _ensemble_to_sql(model: GBTClassificationModel) -> str:
    """Convert the ensemble to SQL from its debug string, MLlib's only tree dump in Python."""
    nodes = iter(
        re.findall(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", model.toDebugString)
    )
    margin = " + ".join(
        f"{literal(weight)} * {_subtree_to_sql(nodes)}" for weight in model.treeWeights
    )
    return f"0.5D + 0.5D * tanh({margin})"


def _subtree_to_sql(nodes: Iterator[tuple[str, str, str]]) -> str:
    feature, threshold, prediction = next(nodes)
    if prediction:
        return f"{prediction}D"
    return f"IF(c.features[{feature}] <= {threshold}D, {_subtree_to_sql(nodes)}, {_subtree_to_sql(nodes)})"
