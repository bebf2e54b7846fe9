"""Regression samples, aggregated to one weighted row (a cell) per distinct feature vector.

Features such as group, tariff, holiday and daily temperature have low cardinality: any number of
readings yields at most a few thousand distinct vectors. For a regressor that only minimises squared
error, fitting on cell means weighted by row count is equivalent to fitting on the raw rows.
Regressors that resample or hold out rows do their own aggregation. Predictions are computed per
cell and joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame

from gridtally.errors import NoTrainingDataError
from gridtally.functions.expressions import aliased_exprs
from gridtally.operators.joins import join_lookup
from gridtally.operators.scaling import Standardizer
from gridtally.sources.scratch import materialize


class Model(Protocol):
    """A trained regression model."""

    def transform(self, features_df: DataFrame) -> DataFrame:
        """Add ``prediction`` to a DataFrame of distinct, unscaled feature vectors."""


class Regressor(Protocol):
    """An estimator that fits a :class:`Model`. Implement it to add an algorithm to a comparison."""

    def fit(self, samples: Samples) -> Model:
        """Fit a model on the training split only."""


@dataclass(frozen=True)
class Samples:
    """Rows with a ``split`` column, plus the aggregates and scaler shared by all regressors.

    Attributes:
        cells: One row per feature vector, with its training row count (``weight``), mean training
            label (``target``) and test row count (``test_rows``).
        scaler: Standardises the features and ``target`` using training set statistics.
    """

    rows: DataFrame
    features: tuple[str, ...]
    label: str
    cells: DataFrame
    scaler: Standardizer
    n_cells: int
    n_train: int
    n_test: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        standardize: bool = True,
    ) -> Samples:
        """Aggregate ``df`` in one pass. Its features and label must not be null.

        If ``standardize`` is false, penalties and distances use the features' original units.
        """
        agg_exprs = aliased_exprs(
            weight="count_if(split = 'train')",
            target=f"avg(IF(split = 'train', {label}, NULL))",
            test_rows="count_if(split = 'test')",
        )
        cells = materialize(df.groupBy(*features).agg(*agg_exprs))
        scaler = Standardizer.fit(
            cells.filter("weight > 0"), [*features, "target"], "weight"
        )
        if not standardize:
            scaler = replace(
                scaler, deviations=scaler.deviations | dict.fromkeys(features, 1.0)
            )
        counts = cells.selectExpr("count(*)", "sum(weight)", "sum(test_rows)").first()
        return cls(
            df, tuple(features), label, cells, scaler, *(count or 0 for count in counts)
        )

    @property
    def train_rows(self) -> DataFrame:
        return self.rows.filter("split = 'train'")

    @property
    def train_cells(self) -> DataFrame:
        return self.cells.filter("weight > 0")

    def fit(self, regressor: Regressor) -> Model:
        if not self.n_train:
            raise NoTrainingDataError(
                "There are no train samples to fit a regression to."
            )
        return regressor.fit(self)

    def score(self, model: Model) -> DataFrame:
        """Return all training and test rows with the model's ``prediction``."""
        return _join_predictions(
            model, self.cells.selectExpr(*self.features), self.rows
        )


def predict(model: Model, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a trained model's ``prediction`` to new rows; null where a feature is missing."""
    return _join_predictions(model, df.selectExpr(*features).dropna().distinct(), df)


def _join_predictions(model: Model, features_df: DataFrame, df: DataFrame) -> DataFrame:
    return join_lookup(
        df, materialize(model.transform(features_df)), features_df.columns, "left"
    )
