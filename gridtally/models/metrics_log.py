"""CSV log of the latest test metrics for each model and data schema version."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from gridtally.functions.expressions import create_literal_df
from gridtally.operators.merges import upsert_by_key
from gridtally.sources.inputs import Inputs
from gridtally.sources.outputs import Outputs
from gridtally.sources.schemas import PRIOR_METRICS, METRIC_COLUMNS

# Version of the feature tables this release trains on. A string, so 1.1 and 1.10 stay distinct.
DATA_SCHEMA_VERSION = "1.0"

LOG_KEYS = ("model_type", "data_schema_version")


class MetricsLog:
    """Reads and updates the ``metrics_log`` table in an output directory.

    Before the first write, reads fall back to the ``prior_metrics`` table in ``start_from`` if it
    exists, and otherwise return an empty DataFrame.
    """

    def __init__(self, outputs: Outputs, start_from: Inputs | None = None) -> None:
        self._table = outputs.csv("metrics_log", PRIOR_METRICS.schema)
        self._start_from = start_from

    def read(self) -> DataFrame:
        if (
            not self._table.exists()
            and self._start_from
            and self._start_from.has(PRIOR_METRICS)
        ):
            return self._start_from.table(PRIOR_METRICS)
        return self._table.read()

    def upsert(self, updates_df: DataFrame) -> DataFrame:
        """Round metrics to four decimal places, upsert them by key and return the updated log."""
        rounded_df = updates_df.selectExpr(
            *LOG_KEYS, *(f"bround({x}, 4) AS {x}" for x in METRIC_COLUMNS)
        )
        return self._table.replace(upsert_by_key(self.read(), rounded_df, LOG_KEYS))

    def record(
        self, metrics_by_model: Mapping[str, Mapping[str, float | None]]
    ) -> DataFrame:
        """Upsert metrics, keyed by model name, under the current schema version."""
        rows = [
            (model_name, DATA_SCHEMA_VERSION, *(metrics[x] for x in METRIC_COLUMNS))
            for model_name, metrics in metrics_by_model.items()
        ]
        return self.upsert(
            create_literal_df(self._table.folder.spark, PRIOR_METRICS.schema, rows)
        )
