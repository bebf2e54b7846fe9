"""Exact k-nearest-neighbour regression without an all-pairs comparison.

The features are a few discrete columns and one continuous *axis*, such as temperature. Training
samples with the same discrete values form a *stratum*. Within a stratum, distance to a query point
increases with the difference along the axis, so its k nearest neighbours are among the k preceding
and k following rows in axis order. Taking these candidates from every stratum gives an exact result
at a cost per query that is independent of the number of samples.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridtally.domain import SEED
from gridtally.functions.expressions import inline_rows, literal, aliased_exprs, over
from gridtally.models.samples import Samples
from gridtally.operators.joins import join_lookup
from gridtally.operators.scaling import Standardizer
from gridtally.operators.splits import draw
from gridtally.sources.scratch import materialize

MAX_STRATA = 1000


@dataclass(frozen=True)
class NeighbourModel:
    """Stores up to k training samples per feature vector, indexed by stratum and ``position``."""

    neighbours: DataFrame
    strata: Sequence[Sequence[float]]
    codes: Sequence[str]
    axis: str
    scaler: Standardizer
    k: int

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the k nearest neighbours' mean label (``prediction``) and max distance (``farthest``)."""
        features = [*self.codes, self.axis]
        # With a large training set, most query points have k exact matches and can skip the search.
        exact_matches_df = (
            self.neighbours.groupBy(*features)
            .agg(
                *aliased_exprs(found="count(*)", prediction="avg(label)", farthest="0D")
            )
            .filter(f"found = {self.k}")
            .drop("found")
        )
        search_results_df = self._search(
            df.selectExpr(*features).join(exact_matches_df, features, "left_anti")
        )
        return df.join(exact_matches_df.unionByName(search_results_df), features)

    def _search(self, query_df: DataFrame) -> DataFrame:
        features = query_df.columns
        strata_expr = inline_rows(
            {"stratum": literal(stratum), self.axis: self.axis}
            for stratum in self.strata
        )
        probes_df = query_df.select(*aliased_exprs(point="struct(*)"), strata_expr)
        positions_df = self.neighbours.selectExpr("stratum", self.axis, "position")
        anchor_expr = (
            f"coalesce(max(position) {over(['stratum'], self.axis)}, 0) AS anchor"
        )
        candidates_expr = (
            f"explode(sequence(greatest(anchor - {self.k - 1}, 1), anchor + {self.k}))"
        )
        stddevs = self.scaler.deviations
        squared_diffs = (
            f"pow((point.{x} - {x}) / {literal(stddevs[x])}, 2)" for x in features
        )
        # Break ties on the unscaled gap, since scaling can round different gaps to the same distance.
        gap_expr = f"abs(point.{self.axis} - {self.axis})"
        distance_window = over(["point"], f"distance, stratum, {gap_expr}, position")
        return (
            probes_df.unionByName(positions_df, allowMissingColumns=True)
            .selectExpr("point", "stratum", anchor_expr)
            .filter("point IS NOT NULL")
            .selectExpr("point", "stratum", f"{candidates_expr} AS position")
            .join(self.neighbours, ["stratum", "position"])
            .selectExpr("*", f"sqrt({' + '.join(squared_diffs)}) AS distance")
            .selectExpr(
                "point", "label", "distance", f"row_number() {distance_window} AS place"
            )
            .filter(f"place <= {self.k}")
            .groupBy("point")
            .agg(*aliased_exprs(prediction="avg(label)", farthest="max(distance)"))
            .selectExpr("point.*", "prediction", "farthest")
        )


@dataclass(frozen=True)
class NearestNeighbours:
    """Predicts the mean label of the ``k`` nearest training samples in standardised feature space.

    Every feature except ``axis`` must be discrete and low-cardinality.
    """

    axis: str
    k: int = 5
    seed: int = SEED

    def fit(self, samples: Samples) -> NeighbourModel:
        discrete_cols = [
            feature for feature in samples.features if feature != self.axis
        ]
        # A query needs at most k samples per feature vector. Spark also applies this limit
        # before the shuffle, so a hot key does not send all its rows to one task.
        random_window = over(samples.features, "draw")
        stratum_expr = f"array({', '.join(f'double({column})' for column in discrete_cols) or '0D'})"
        candidates_df = self._contenders(samples)
        neighbours_df = materialize(
            candidates_df.selectExpr(
                *samples.features,
                f"{samples.label} AS label",
                f"row_number() {random_window} AS pick",
            )
            .filter(f"pick <= {self.k}")
            .selectExpr("*", f"{stratum_expr} AS stratum")
            .selectExpr(
                "*",
                f"row_number() {over(['stratum'], f'{self.axis}, pick')} AS position",
            )
        )
        stratum_rows = (
            neighbours_df.filter("position = 1").select("stratum").take(MAX_STRATA + 1)
        )
        if len(stratum_rows) > MAX_STRATA:
            raise ValueError(
                f"{discrete_cols} form more than {MAX_STRATA} combinations; they aren't codes"
            )
        strata = [row.stratum for row in stratum_rows]
        return NeighbourModel(
            neighbours_df, strata, discrete_cols, self.axis, samples.scaler, self.k
        )

    def _contenders(self, samples: Samples) -> DataFrame:
        """Prefilter to training rows whose ``draw`` may be among the k lowest per feature vector.

        Draws are bucketed modulo k. The k bucket minima are distinct draws, so their maximum is an
        upper bound on the k lowest. Feature vectors with an empty bucket keep all their rows.
        """
        train_df = samples.train_rows
        draws_df = train_df.selectExpr(
            "*", f"{draw(train_df.columns, self.seed)} AS draw"
        )
        buckets = draws_df.groupBy(
            *samples.features, *aliased_exprs(remainder=f"pmod(draw, {self.k})")
        )
        bucket_minima = buckets.agg(*aliased_exprs(lowest="min(draw)")).groupBy(
            *samples.features
        )
        bounds_df = bucket_minima.agg(
            *aliased_exprs(bound=f"IF(count(*) = {self.k}, max(lowest), NULL)")
        )
        joined_df = join_lookup(draws_df, materialize(bounds_df), samples.features)
        return joined_df.filter("bound IS NULL OR draw <= bound")
