"""Adapter for using an MLlib estimator as a regressor."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.models.samples import Samples


@dataclass(frozen=True)
class MllibModel:
    """A fitted MLlib model and the expression that builds its standardised feature vector."""

    fitted: Transformer
    vector: Column

    def transform(self, df: DataFrame) -> DataFrame:
        return self.fitted.transform(df.withColumn("features", self.vector)).drop(
            "features"
        )


@dataclass(frozen=True)
class MllibRegressor:
    """Wraps any MLlib regressor and fits it on the train split."""

    estimator: Estimator

    def fit(self, samples: Samples) -> MllibModel:
        vector_col = array_to_vector(F.expr(samples.scaler.vector(samples.features)))
        # Checkpoint to truncate the lineage, since fitting may run many jobs.
        train_df = samples.train_rows.select(vector_col, samples.label).toDF(
            "features", "label"
        )
        return MllibModel(self.estimator.fit(train_df.checkpoint()), vector_col)
