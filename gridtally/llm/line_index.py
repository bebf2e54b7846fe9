"""An LSM-style index of the line hashes seen in a corpus, stored as levels of sorted runs.

A run is a Parquet table bucketed and sorted by hash, and each hash is in only one run. A new
batch is merge-joined with each run bucket by bucket, so only the batch is ever shuffled.
Compacting full levels keeps the number of runs logarithmic in the number of batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.expressions import literal
from gridtally.session import get_shared_dir
from gridtally.sources.folders import Folder
from gridtally.sources.outputs import Documents

_RUN_SCHEMA = "line_hash binary, owner long"
_OCCURRENCE_SCHEMA = "line_hash binary, doc_id long, text_hash long, line_no int"


class LineIndex:
    """Sorted runs in a shared folder, with a log of lines duplicated across documents.

    A line's owner is the largest ``doc_id`` containing it in the first batch where it appears. A
    batch is committed once the manifest lists it, so an interrupted job can safely retry. Files
    under an explicit ``path`` are never deleted; runs absent from the latest manifest are safe to
    remove. Without a path, the index is temporary and is deleted when the application exits.
    ``buckets`` is fixed at creation.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        buckets: int | None = None,
        runs_per_level: int = 2,
    ) -> None:
        if runs_per_level < 2:
            raise ValueError("A level is merged when it has two runs or more")
        self._spark = spark
        self._runs_per_level = runs_per_level
        self._folder = Folder(
            spark, path or f"{get_shared_dir(spark)}/{_unique_name('gridtally-lines')}"
        )
        if not path:
            self._folder.file_system.mkdirs(self._folder.hadoop_path)
            self._folder.file_system.deleteOnExit(self._folder.hadoop_path)
        self._manifests = Documents(self._folder / "manifest")
        manifest = self._manifests.latest() if self._manifests.exists() else {}
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.buckets: int = manifest.get("buckets", buckets or shuffle_partitions)
        self.levels: list[list[str]] = manifest.get("levels", [[]])
        self.batches: dict[str, str] = manifest.get("batches", {})

    def add(self, occurrences: DataFrame, batch_id: str) -> None:
        """Index a batch's lines. Adding the same ``batch_id`` again is a no-op."""
        if batch_id in self.batches:
            return
        self.compact()
        new_run = _unique_name("run")
        log_name = _unique_name("repeats")
        existing_runs = [name for level in self.levels for name in level]
        with self._tables([new_run, *existing_runs]) as (new_table, *existing_tables):
            new_lines = occurrences.groupBy("line_hash").agg(
                F.max("doc_id").alias("owner")
            )
            for table in existing_tables:
                new_lines = new_lines.join(
                    self._spark.table(table).hint("merge"), "line_hash", "left_anti"
                )
            self._fill(new_table, new_lines)
            owners = self._spark.table(new_table).withColumnRenamed(
                "line_hash", "owned"
            )
            is_owner = F.expr("line_hash = owned AND doc_id <=> owner")
            occurrences.join(owners, is_owner, "left_anti").write.parquet(
                (self._folder / log_name).path
            )
        self._save(
            [[*self.levels[0], new_run], *self.levels[1:]],
            {**self.batches, batch_id: log_name},
        )

    def compact(self) -> None:
        """If the lowest level is full, merge it and any levels that fill in turn into one run."""
        if len(self.levels[0]) < self._runs_per_level:
            return
        levels, depth = [*self.levels, []], 1
        while len(levels[depth]) + 1 >= self._runs_per_level:
            depth += 1
        merged_run = _unique_name("run")
        paths = [(self._folder / run).path for level in levels[:depth] for run in level]
        with self._tables([merged_run]) as (table,):
            self._fill(table, self._spark.read.schema(_RUN_SCHEMA).parquet(*paths))
        empty_levels = [[] for _ in range(depth)]
        self._save(
            [*empty_levels, [*levels[depth], merged_run], *self.levels[depth + 1 :]],
            self.batches,
        )

    def repeats(self, batch_id: str | None = None) -> DataFrame:
        """Return line occurrences outside their owner document, for one batch or all batches."""
        log_names = (
            self.batches.values() if batch_id is None else [self.batches[batch_id]]
        )
        paths = [(self._folder / log_name).path for log_name in log_names]
        return self._spark.read.schema(_OCCURRENCE_SCHEMA).parquet(*paths)

    def _fill(self, table: str, entries: DataFrame) -> None:
        entries.repartition(self.buckets, "line_hash").write.insertInto(table)

    def _save(self, levels: list[list[str]], batches: dict[str, str]) -> None:
        self._manifests.add(
            {"buckets": self.buckets, "levels": levels, "batches": batches}
        )
        self.levels, self.batches = levels, batches

    @contextmanager
    def _tables(self, runs: list[str]) -> Iterator[list[str]]:
        """Temporarily register runs as external tables so that Spark knows their bucket layout."""
        tables = [_unique_name("gridtally_line_run") for _ in runs]
        try:
            for table, run in zip(tables, runs):
                self._spark.sql(
                    f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet"
                    f" CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.buckets} BUCKETS"
                    f" LOCATION {literal(self._location(run))}"
                )
            yield tables
        finally:
            for table in tables:
                self._spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _location(self, run: str) -> str:
        return self._folder.file_system.makeQualified(
            (self._folder / run).hadoop_path
        ).toString()


def _unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex}"
