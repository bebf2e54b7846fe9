"""Versioned result tables with atomic writes.

Each write is a regular Spark write to a new numbered subdirectory, committed once Spark creates
its ``_SUCCESS`` marker. Nothing is overwritten or deleted, so readers always see a consistent
snapshot and a job can read the table it is about to replace. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from posixpath import basename

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter

from gridtally.functions.expressions import create_literal_df, over
from gridtally.sources.csv_files import CSV_DIALECT
from gridtally.sources.folders import Folder
from gridtally.sources.schemas import Schema, to_ddl

# After this many deltas, the next upsert compacts the table to limit read amplification.
MAX_DELTAS = 16

_VERSION_NAME = re.compile(r"(\d{8})-(full|delta)-(\w+)-[0-9a-f]{8}")
_MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class _Version:
    number: int
    kind: str
    load: str
    folder: Folder

    @cached_property
    def is_complete(self) -> bool:
        return (self.folder / "_SUCCESS").exists()


@dataclass(frozen=True)
class PartitionSpec:
    """Hive-style ``<name>=<value>`` partitioning by a low-cardinality SQL expression."""

    name: str
    formula: str


class StoredTable:
    """A Parquet table made up of its latest full snapshot and any subsequent deltas.

    Deltas are tagged with a load ID. Writing the same load again is a no-op, which makes
    micro-batch retries and job restarts idempotent. With a ``schema``, a missing table reads as
    empty. Partitioned tables require a schema. A DataFrame that already has the partition column
    is assumed to be partitioned by it and is written without a shuffle.
    """

    def __init__(
        self,
        folder: Folder,
        schema: Schema | None = None,
        partitioning: PartitionSpec | None = None,
    ) -> None:
        self.folder = folder
        self._schema = schema
        self._parts = partitioning
        self._versions = [
            _Version(int(match[1]), match[2], match[3], folder / name)
            for name in folder.names()
            if (match := _VERSION_NAME.fullmatch(name))
        ]

    def exists(self) -> bool:
        return self.last_load() is not None

    def last_load(self) -> str | None:
        """Return the ID of the most recently committed load, if any."""
        return next((version.load for version in self._newest_first()), None)

    def has(self, load: str) -> bool:
        """Return whether this load has been committed."""
        return bool(self._paths_of(load))

    def needs_compaction(self) -> bool:
        return len(self._current_versions()) >= MAX_DELTAS

    def current_paths(self) -> list[str]:
        """Return the directories that make up the current table, oldest first."""
        folders = [version.folder for version in self._current_versions()]
        if self._parts:
            prefix = f"{self._parts.name}="
            folders = [
                parent / name
                for parent in folders
                for name in parent.names()
                if prefix in name
            ]
        return [folder.path for folder in folders]

    def read(self) -> DataFrame:
        return self._scan(self.current_paths())

    def read_load(self, load: str) -> DataFrame:
        """Read the rows written by the given load."""
        return self._scan(self._paths_of(load))

    def read_parts_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` belong to, pruning all others."""
        paths = self.current_paths()
        if self._parts and paths:
            partition_values = df.selectExpr(self._parts.formula).distinct().collect()
            partition_dirs = {
                f"{self._parts.name}={value}" for (value,) in partition_values
            }
            paths = [path for path in paths if basename(path) in partition_dirs]
        return self._scan(paths)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and read the result back."""
        self._write(df, "full", "all")
        return self.read()

    def append(self, df: DataFrame, load: str) -> None:
        """Append ``df`` as a delta, unless this load is already committed."""
        if not self.has(load):
            self._write(df, "delta", load)

    def _newest_first(self) -> Iterator[_Version]:
        """Iterate over committed versions, newest first, checking ``_SUCCESS`` markers lazily."""
        return (version for version in reversed(self._versions) if version.is_complete)

    def _current_versions(self) -> list[_Version]:
        current = []
        for version in self._newest_first():
            current.append(version)
            if version.kind == "full":
                break
        return current[::-1]

    def _paths_of(self, load: str) -> list[str]:
        return [
            v.folder.path for v in self._versions if v.load == load and v.is_complete
        ]

    def _write(self, df: DataFrame, kind: str, load: str) -> None:
        version_number = self._versions[-1].number + 1 if self._versions else 1
        name = f"{version_number:08d}-{kind}-{load}-{uuid.uuid4().hex[:8]}"
        if not _VERSION_NAME.fullmatch(name):
            raise ValueError(
                f"A load is named with letters, digits and underscores, not {load!r}"
            )
        target = self.folder / name
        self._writer(df).options(**_MARK_SUCCESS).save(
            target.path, mode="errorifexists"
        )
        self._schema = dict((df.drop(self._parts.name) if self._parts else df).dtypes)
        self._versions.append(_Version(version_number, kind, load, target))

    def _scan(self, paths: list[str]) -> DataFrame:
        if paths:
            return self._reader().load(
                paths, schema=to_ddl(self._schema) if self._schema else None
            )
        if self._schema is None:
            raise FileNotFoundError(f"There is no table {self.folder.path}")
        return create_literal_df(self.folder.spark, self._schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if not self._parts:
            return df.write.format("parquet")
        column = self._parts.name
        if column not in df.columns:
            # Rebalance so small partitions get one file and large ones are split across tasks.
            df = df.selectExpr("*", f"{self._parts.formula} AS {column}").hint(
                "rebalance", column
            )
        return df.write.format("parquet").partitionBy(column)

    def _reader(self) -> DataFrameReader:
        return self.folder.spark.read.format("parquet").option(
            "recursiveFileLookup", True
        )


class CsvTable(StoredTable):
    """A table of CSV files with headers. Without a schema, all columns are read as strings.

    The latest version is also published to the sibling directory ``<name>.csv`` for dashboards
    and other consumers that are not version-aware.
    """

    def replace(self, df: DataFrame) -> DataFrame:
        """Store and publish ``df``, archiving the previous copy under ``_superseded``."""
        stored_df = super().replace(df)
        version = basename(self.current_paths()[0])
        published_dir = Folder(self.folder.spark, f"{self.folder.path}.csv")
        staging_dir = self.folder / f"draft-{version}"
        self._writer(stored_df).save(staging_dir.path, mode="errorifexists")
        if published_dir.exists():
            published_dir.move_to(self.folder / "_superseded" / f"before-{version}")
        staging_dir.move_to(published_dir)
        return stored_df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("csv").options(**CSV_DIALECT)

    def _reader(self) -> DataFrameReader:
        # Use a null sentinel that never occurs, so only unquoted empty fields are read as null.
        reader = self.folder.spark.read.format("csv")
        return reader.options(**CSV_DIALECT, multiLine=True, nullValue="\0")


class KeyedTable(StoredTable):
    """A merge-on-read table that returns the latest row for each key.

    If the table is partitioned, the partition value must be derived from the key columns.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        schema: Schema | None = None,
        partitioning: PartitionSpec | None = None,
    ) -> None:
        super().__init__(folder, schema, partitioning)
        self.keys = list(keys)

    def read(self) -> DataFrame:
        return self._newest_rows(super().read())

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose keys are in ``keys_df``, filtering before the deduplication shuffle."""
        return self._newest_rows(self.read_parts_of(keys_df), keys_df)

    def upsert(self, df: DataFrame, load: str) -> None:
        """Upsert a load's rows, periodically compacting the table into a full snapshot."""
        if not self.needs_compaction():
            self.append(df, load)
        elif not self.has(load):
            unchanged_df = self.read().join(df, self.keys, "left_anti")
            self._write(df.unionByName(unchanged_df), "full", load)

    def _newest_rows(
        self, df: DataFrame, keys_df: DataFrame | None = None
    ) -> DataFrame:
        needs_dedup = len(self._current_versions()) > 1 and bool(df.inputFiles())
        if needs_dedup:
            df = df.selectExpr("*", "_metadata.file_path AS stored_in")
        if keys_df is not None:
            df = df.join(keys_df, self.keys, "left_semi")
        if not needs_dedup:
            return df
        recency_window = over(self.keys, "stored_in DESC")
        ranked_df = df.selectExpr("*", f"row_number() {recency_window} AS recency")
        return ranked_df.filter("recency = 1").drop("recency", "stored_in")


class PartitionedTable(StoredTable):
    """A large table with dynamic partition overwrite. Reads use each partition's latest version."""

    def current_paths(self) -> list[str]:
        return list({basename(path): path for path in super().current_paths()}.values())

    def replace_parts(self, df: DataFrame) -> DataFrame:
        """Atomically replace the partitions present in ``df`` and return the full table."""
        self._write(df, "delta" if self.exists() else "full", "all")
        return self.read()
