"""SparkSession defaults and the shared directory for intermediate tables."""

from __future__ import annotations

import tempfile
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from gridtally.sources.folders import Folder

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # One account can hold a third of the readings, so split skewed join partitions even if that
    # requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # With thousands of partitions, only unusually large shuffle blocks have their sizes recorded
    # individually.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Jobs don't require them."""
    builder = SparkSession.builder.appName("gridtally")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder that ends with it.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        # MLlib truncates lineage between iterations only if a checkpoint directory is set.
        sc.setCheckpointDir(configured_dir or _get_temp_dir(spark))
    return configured_dir or sc.getCheckpointDir()


def _get_temp_dir(spark: SparkSession) -> str:
    folder = Folder(spark, Path(tempfile.mkdtemp(prefix="gridtally-")).as_uri())
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder.path
