"""Persist trained regressors and score new rows using only the saved artifacts."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.errors import NotTrainedError
from gridtally.functions.labels import encode_label
from gridtally.models.kernel import KernelModel
from gridtally.models.linear import LinearModel
from gridtally.models.neighbours import NeighbourModel
from gridtally.models.network import NetworkModel
from gridtally.models.samples import Model, predict
from gridtally.models.trees import TreeEnsemble
from gridtally.operators.scaling import Standardizer
from gridtally.sources.folders import Folder
from gridtally.sources.outputs import Documents

_MODEL_CLASSES = {
    model_cls.__name__: model_cls
    for model_cls in (
        KernelModel,
        LinearModel,
        NeighbourModel,
        NetworkModel,
        TreeEnsemble,
    )
}


@dataclass(frozen=True)
class SavedRegressor:
    """A model (including its scaling), its feature names and ``codes`` for categorical features.

    Each save adds a version to the model's folder, and the latest complete one is loaded.
    """

    model: Model
    features: Sequence[str]
    codes: Mapping[str, Mapping[str, int]]

    def __post_init__(self) -> None:
        if not hasattr(self.model, "transform"):
            raise NotTrainedError(f"{self.model} has not been trained.")

    @classmethod
    def load(cls, folder: Folder) -> SavedRegressor:
        document = Documents(folder).latest()
        kwargs = {
            name: _deserialise_field(folder, *field)
            for name, field in document["fields"].items()
        }
        return cls(
            _MODEL_CLASSES[document["kind"]](**kwargs),
            document["features"],
            document["codes"],
        )

    def save(self, folder: Folder) -> None:
        class_name = type(self.model).__name__
        if class_name not in _MODEL_CLASSES:
            raise TypeError(f"There is no file format for a {class_name}")
        serialised = {
            f.name: _serialise_field(folder, getattr(self.model, f.name))
            for f in fields(self.model)
        }
        metadata = {"features": self.features, "codes": self.codes}
        Documents(folder).add({"kind": class_name, "fields": serialised, **metadata})

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows with raw categorical, boolean and numeric features.

        The prediction is null where a feature is null or has a category unseen during training.
        """
        feature_cols = [
            (
                encode_label(name, self.codes[name])
                if name in self.codes
                else df[name].cast("double")
            )
            for name in self.features
        ]
        encoded_df = df.select(F.struct("*"), *feature_cols).toDF(
            "given", *self.features
        )
        return predict(self.model, encoded_df, self.features).select(
            "given.*", "prediction"
        )


def _serialise_field(folder: Folder, value: Any) -> tuple[str, Any]:
    """Return a field's format and JSON payload. DataFrames are written to ``folder`` as Parquet."""
    if isinstance(value, DataFrame):
        name = f"table-{uuid.uuid4().hex}"
        value.write.parquet((folder / name).path)
        return "table", name
    if isinstance(value, Standardizer):
        return "scaler", asdict(value)
    if isinstance(value, np.ndarray):
        return "array", value.tolist()
    return "plain", value


def _deserialise_field(folder: Folder, field_format: str, payload: Any) -> Any:
    if field_format == "table":
        return folder.spark.read.parquet((folder / payload).path)
    if field_format == "scaler":
        return Standardizer(**payload)
    return np.array(payload) if field_format == "array" else payload
