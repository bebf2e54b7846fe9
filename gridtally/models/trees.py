"""Histogram-based random forests and gradient-boosted trees.

Spark bins each feature and aggregates the training rows per bin combination, which gives the
sufficient statistics for a tree under squared error. The histogram's size is bounded by the bins
rather than the row count, so a single task can grow a whole tree from it. MLlib would instead run
one job per level of every tree, and does not accept a histogram per tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.domain import SEED
from gridtally.functions.expressions import literal, aliased_exprs
from gridtally.models.moments import as_matrix
from gridtally.models.samples import Samples
from gridtally.operators.tasks import bounded_scans

# Parallel arrays indexed by node: the split feature, the highest bin routed to the left child, the
# left child's index (0 for a leaf; the right child is at the next index), and the node's value.
Tree = Mapping[str, Sequence[float]]

_TREE_SCHEMA = "number int, feature array<long>, cut array<long>, child array<long>, value array<double>"
_SUM_AGGREGATES = {"weight": "sum(weight)", "total": "sum(total)"}


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive tree ensemble. ``edges`` holds the upper bin edges of each feature."""

    features: Sequence[str]
    edges: Sequence[Sequence[float]]
    trees: Sequence[Tree]

    def transform(self, features_df: DataFrame) -> DataFrame:
        edges = self.edges
        trees = [
            {name: np.array(values) for name, values in tree.items()}
            for tree in self.trees
        ]

        @F.arrow_udf("double")
        def predict(vectors: pa.Array) -> pa.Array:
            bins = _assign_bins(as_matrix(vectors), edges)
            return pa.array(sum(_predict_tree(tree, bins) for tree in trees))

        return features_df.withColumn(
            "prediction", predict(F.expr(_feature_vector_expr(self.features)))
        )


@dataclass(frozen=True)
class RandomForest:
    """Bagged trees that consider every feature at each split.

    Each tree samples each training row a Poisson(1) number of times (Oza and Russell, 2001). The
    samples are aggregated map-side, so only histograms are shuffled.
    """

    trees: int = 100
    depth: int = 20
    bins: int = 32
    seed: int = SEED

    def fit(self, samples: Samples) -> TreeEnsemble:
        edges = _bin_edges(samples, self.bins)
        max_depth = self.depth
        tree_weight = 1 / self.trees
        target_mean = samples.scaler.means["target"]

        def fit_tree(key: tuple[pa.Scalar], histogram: pa.Table) -> pa.Table:
            bins, weights, totals = _unpack_histogram(histogram)
            if not weights.any():
                weights = weights + 1
                totals = totals + target_mean
            tree = _grow_tree(bins, weights, totals, max_depth, tree_weight)
            return pa.Table.from_pylist([{"number": np.int32(key[0].as_py()), **tree}])

        # Sort so that a retried task assigns the same bootstrap counts to each row.
        train_df = samples.train_rows.sortWithinPartitions(
            *samples.features, samples.label
        )
        train_df = train_df.select(
            *aliased_exprs(
                inputs=_feature_vector_expr(samples.features),
                label=f"{samples.label} * 1D",
            )
        )
        resample = partial(
            _bootstrap_histograms, edges=edges, trees=self.trees, seed=self.seed
        )
        partial_sums = train_df.mapInArrow(
            resample, "bins binary, weight array<long>, total array<double>"
        )
        exploded_df = partial_sums.selectExpr(
            "bins", "posexplode(arrays_zip(weight, total)) AS (number, own)"
        )
        histograms = (
            exploded_df.select("*", "own.*")
            .groupBy("number", "bins")
            .agg(*aliased_exprs(**_SUM_AGGREGATES))
        )
        parallelism = train_df.sparkSession.sparkContext.defaultParallelism
        by_tree = histograms.repartition(
            min(parallelism, self.trees), "number"
        ).groupBy("number")
        with bounded_scans(train_df.sparkSession, samples.n_train + samples.n_test):
            return _build_ensemble(
                samples, edges, by_tree.applyInArrow(fit_tree, _TREE_SCHEMA)
            )


@dataclass(frozen=True)
class GradientBoosting:
    """Squared-error boosting: trees after the first fit residuals with learning rate ``rate``."""

    trees: int = 100
    depth: int = 3
    rate: float = 0.1
    bins: int = 32

    def fit(self, samples: Samples) -> TreeEnsemble:
        edges = _bin_edges(samples, self.bins)
        max_depth = self.depth
        tree_weights = [1.0, *[self.rate] * (self.trees - 1)]

        def fit_trees(histogram: pa.Table) -> pa.Table:
            bins, weights, residuals = _unpack_histogram(histogram)
            trees = []
            for tree_index, tree_weight in enumerate(tree_weights):
                tree = _grow_tree(bins, weights, residuals, max_depth, tree_weight)
                residuals = residuals - weights * _predict_tree(tree, bins)
                trees.append({"number": np.int32(tree_index), **tree})
            return pa.Table.from_pylist(trees)

        @F.arrow_udf("binary")
        def encode_bins(vectors: pa.Array) -> pa.Array:
            return pa.array(
                map(bytes, _assign_bins(as_matrix(vectors), edges)), pa.binary()
            )

        binned_df = samples.train_cells.select(
            encode_bins(F.expr(_feature_vector_expr(samples.features))).alias("bins"),
            *aliased_exprs(weight="weight", total="weight * target"),
        )
        histogram = binned_df.groupBy("bins").agg(*aliased_exprs(**_SUM_AGGREGATES))
        return _build_ensemble(
            samples, edges, histogram.groupBy().applyInArrow(fit_trees, _TREE_SCHEMA)
        )


def _feature_vector_expr(features: Sequence[str]) -> str:
    return f"array({', '.join(f'double({feature})' for feature in features)})"


def _bin_edges(samples: Samples, n_bins: int) -> list[list[float]]:
    """Return quantiles of each feature's distinct training values as its bin edges.

    For a low-cardinality feature, each value gets its own bin.
    """
    values_df = samples.train_cells.selectExpr(
        f"posexplode({_feature_vector_expr(samples.features)})"
    ).distinct()
    quantile_levels = literal([i / n_bins for i in range(1, n_bins)])
    edges_df = values_df.groupBy("pos").agg(
        F.expr(f"percentile(col, {quantile_levels})")
    )
    return [feature_edges for _, feature_edges in sorted(edges_df.collect())]


def _build_ensemble(
    samples: Samples, edges: list[list[float]], trees: DataFrame
) -> TreeEnsemble:
    sorted_trees = trees.toArrow().sort_by("number").drop_columns("number")
    return TreeEnsemble(samples.features, edges, sorted_trees.to_pylist())


def _assign_bins(vectors: np.ndarray, edges: Sequence[Sequence[float]]) -> np.ndarray:
    return np.column_stack(list(map(np.searchsorted, edges, vectors.T))).astype(
        np.int16
    )


def _bootstrap_histograms(
    batches: Iterator[pa.RecordBatch],
    edges: Sequence[Sequence[float]],
    trees: int,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    """Yield every tree's bootstrap count and label sum for each bin combination in a batch."""
    rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
    for batch in batches:
        bins = _assign_bins(as_matrix(batch["inputs"]), edges)
        order = np.lexsort(bins.T)
        sample_counts = rng.poisson(1, (len(bins), trees))[order]
        group_starts = np.flatnonzero(
            np.diff(bins[order], axis=0, prepend=-1).any(axis=1)
        )
        weighted_labels = sample_counts * batch["label"].to_numpy()[order, None]
        yield pa.record_batch(
            {
                "bins": list(map(bytes, bins[order[group_starts]])),
                "weight": list(np.add.reduceat(sample_counts, group_starts)),
                "total": list(np.add.reduceat(weighted_labels, group_starts)),
            }
        )


def _unpack_histogram(histogram: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    histogram = histogram.sort_by("bins")
    bins = np.frombuffer(b"".join(histogram["bins"].to_pylist()), np.int16)
    sums = (histogram[name].to_numpy() for name in _SUM_AGGREGATES)
    return bins.reshape(len(histogram), -1), *sums


def _grow_tree(
    bins: np.ndarray,
    weights: np.ndarray,
    totals: np.ndarray,
    max_depth: int,
    tree_weight: float,
) -> Tree:
    """Grow a tree level by level, choosing the splits that most reduce squared error.

    Node values are scaled by ``tree_weight``.
    """
    n_features = bins.shape[1]
    n_bins = int(bins.max()) + 1
    nodes, next_level_offset, levels = np.zeros(len(bins), int), 0, []
    while len(nodes):
        n_nodes = nodes.max() + 1
        next_level_offset += n_nodes
        indices = (
            (nodes[:, None] * n_features + np.arange(n_features)) * n_bins + bins
        ).ravel()
        left_weight, left_total = (
            np.bincount(indices, sums.repeat(n_features), n_nodes * n_features * n_bins)
            .reshape(n_nodes, n_features, n_bins)
            .cumsum(axis=2)
            .reshape(n_nodes, -1)
            for sums in (weights, totals)
        )
        node_weight = left_weight[:, -1:]
        node_mean = left_total[:, -1:] / left_weight[:, -1:]
        denom = left_weight * (node_weight - left_weight)
        gain = (left_total - node_mean * left_weight) ** 2 / np.where(
            denom > 0, denom, np.inf
        )
        # Treat gains within floating-point tolerance as ties and pick the first.
        best_split = (gain >= gain.max(axis=1, keepdims=True) * (1 - 1e-9)).argmax(
            axis=1
        )
        is_split = (gain.max(axis=1) > 1e-18) & (len(levels) < max_depth)
        feature, threshold = np.divmod(best_split, n_bins)
        left_child = 2 * (np.cumsum(is_split) - 1)
        levels.append(
            (
                feature,
                threshold,
                (next_level_offset + left_child) * is_split,
                tree_weight * node_mean[:, 0],
            )
        )
        bins, weights, totals, nodes = (
            x[is_split[nodes]] for x in (bins, weights, totals, nodes)
        )
        nodes = left_child[nodes] + (
            bins[np.arange(len(bins)), feature[nodes]] > threshold[nodes]
        )
    return dict(
        zip(("feature", "cut", "child", "value"), map(np.concatenate, zip(*levels)))
    )


def _predict_tree(tree: Tree, bins: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(bins), int)
    while (left_children := tree["child"][nodes]).any():
        go_right = (
            bins[np.arange(len(bins)), tree["feature"][nodes]] > tree["cut"][nodes]
        )
        nodes = np.where(left_children > 0, left_children + go_right, nodes)
    return tree["value"][nodes]
