"""Intermediate tables in the cluster's shared directory."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from gridtally.session import get_shared_dir
from gridtally.sources.folders import Folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new scratch table and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a later join broadcasts the table if it is below the broadcast threshold
    and shuffles it otherwise. The scratch table is deleted when the application exits.
    """
    spark = rows.sparkSession
    folder = (
        Folder(spark, get_shared_dir(spark)) / f"gridtally-scratch-{uuid.uuid4().hex}"
    )
    rows.write.parquet(folder.path, mode="errorifexists")
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return spark.read.schema(rows.schema).parquet(folder.path)
