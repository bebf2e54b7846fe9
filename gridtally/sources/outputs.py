"""A job's output directory, holding its tables, reports and saved models."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from gridtally.session import get_shared_dir
from gridtally.sources.folders import Folder
from gridtally.sources.schemas import Schema
from gridtally.sources.tables import (
    CsvTable,
    KeyedTable,
    PartitionedTable,
    PartitionSpec,
    StoredTable,
)

log = logging.getLogger(__name__)

MONTH_PARTITIONS = PartitionSpec("month", "trunc(day, 'month')")


class Documents:
    """An append-only store of small JSON documents, such as report or model versions."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._names = [
            name for name in folder.names() if re.fullmatch(r"\d{8}\.json", name)
        ]

    def exists(self) -> bool:
        return bool(self._names)

    def add(self, document: Any) -> None:
        version = int(self._names[-1][:8]) + 1 if self._names else 1
        name = f"{version:08d}.json"
        self._folder.write_json(name, document)
        self._names.append(name)

    def latest(self) -> Any:
        if not self._names:
            raise FileNotFoundError(f"Nothing has been saved to {self._folder.path}")
        return self._folder.read_json(self._names[-1])

    def all(self) -> list[Any]:
        return [self._folder.read_json(name) for name in self._names]


class Outputs:
    """A job's outputs. ``output_dir`` defaults to a new directory under the shared directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        if output_dir is None:
            output_dir = f"{get_shared_dir(spark)}/gridtally-output-{uuid.uuid4().hex}"
            log.info("Writing results to %s", output_dir)
        self.folder = Folder(spark, str(output_dir))

    def table(
        self,
        name: str,
        schema: Schema | None = None,
        partitioning: PartitionSpec | None = None,
    ) -> StoredTable:
        return StoredTable(self.folder / name, schema, partitioning)

    def csv(self, name: str, schema: Schema | None = None) -> CsvTable:
        return CsvTable(self.folder / name, schema)

    def keyed(
        self,
        name: str,
        keys: Sequence[str],
        schema: Schema | None = None,
        partitioning: PartitionSpec | None = None,
    ) -> KeyedTable:
        return KeyedTable(self.folder / name, keys, schema, partitioning)

    def parted(
        self, name: str, partitioning: PartitionSpec, schema: Schema | None = None
    ) -> PartitionedTable:
        return PartitionedTable(self.folder / name, schema, partitioning)

    def monthly(self, name: str, schema: Schema | None = None) -> PartitionedTable:
        """Return a table partitioned by the month of its ``day`` column."""
        return self.parted(name, MONTH_PARTITIONS, schema)

    def documents(self, name: str) -> Documents:
        return Documents(self.folder / name)

    def report(self, name: str, metrics: Any) -> None:
        """Log summary metrics and save them as JSON alongside the results."""
        log.info("%s: %s", name, metrics)
        self.documents(name).add(metrics)
