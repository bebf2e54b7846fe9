"""Read Parquet or CSV input tables by column name, using their declared schemas."""

from __future__ import annotations

import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridtally.sources import schemas
from gridtally.sources.csv_files import read_csv
from gridtally.sources.folders import Folder
from gridtally.sources.schemas import TableSpec, to_ddl
from gridtally.sources.tables import StoredTable


class Inputs:
    """Reader for the tables in an input directory.

    NaN is normalised to null, so jobs handle only one representation of missing values.
    ``strict`` and ``multiline`` apply to CSV files; see :func:`read_csv`.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        strict: bool = False,
        multiline: bool = False,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, str(input_dir))
        self._strict = strict
        self._multiline = multiline

    @cached_property
    def readings(self) -> DataFrame:
        return self.table(schemas.READINGS)

    @cached_property
    def households(self) -> DataFrame:
        return self.table(schemas.HOUSEHOLDS)

    @cached_property
    def weather(self) -> DataFrame:
        return self.table(schemas.WEATHER)

    @cached_property
    def holidays(self) -> DataFrame:
        return self.table(schemas.HOLIDAYS)

    def has(self, spec: TableSpec) -> bool:
        return (
            self._locate(spec) is not None
            or StoredTable(self._folder / spec.name).exists()
        )

    def table(self, spec: TableSpec) -> DataFrame:
        """Read a table from Parquet or CSV, falling back to one written by an ingestion job."""
        path = self._locate(spec)
        if path is None:
            return _nan_as_null(StoredTable(self._folder / spec.name).read())
        if path.endswith(".parquet"):
            return _nan_as_null(
                self._spark.read.schema(to_ddl(spec.schema)).parquet(path)
            )
        return _nan_as_null(
            read_csv(self._spark, path, spec, self._strict, self._multiline)
        )

    def fingerprint(self, *specs: TableSpec) -> str:
        """Return a hash that changes when a file in these tables is added, removed or rewritten.

        It is computed from file paths, sizes and modification times; file contents are not read.
        """
        paths = []
        for spec in specs:
            path = self._locate(spec)
            paths += (
                [path]
                if path
                else StoredTable(self._folder / spec.name).current_paths()
            )
        if not paths:
            return "0"
        files = self._spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        digest = "hex(bit_xor(xxhash64(path, length, modificationTime)))"
        return files.selectExpr(f"concat_ws('-', count(*), {digest})").first()[0]

    def stream(self, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet table as a stream of its existing and newly arriving files."""
        # By default Spark would skip a file that lands with a timestamp over a week old.
        reader = self._spark.readStream.schema(to_ddl(spec.schema)).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        table = self._folder / f"{spec.name}.parquet"
        if not table.file_system.isFile(table.hadoop_path):
            return _nan_as_null(reader.parquet(table.path))
        # The file source rejects a single file path but accepts a glob that matches only that file.
        escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._folder.path)
        return _nan_as_null(reader.parquet(f"{escaped_dir}/{spec.name}[.]parquet"))

    def _locate(self, spec: TableSpec) -> str | None:
        names = (f"{spec.name}.parquet", f"{spec.name}.csv", spec.export_name)
        candidates = (self._folder / name for name in names if name)
        return next(
            (candidate.path for candidate in candidates if candidate.exists()), None
        )


def _nan_as_null(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *(
            f"nanvl({name}, NULL) AS {name}" if dtype == "double" else name
            for name, dtype in df.dtypes
        )
    )
