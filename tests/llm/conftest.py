"""Fixtures for the corpus tests."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def unbroadcast(spark: SparkSession) -> SparkSession:
    """A session with auto-broadcast and partition coalescing disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return session


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    return dict(zip(docs.doc_id.tolist(), docs.text))


@pytest.fixture(scope="session")
def labelled_dir(sample_dir: str) -> str:
    """Directory of the largest sample tables, which have enough labels to evaluate a classifier."""
    return f"{sample_dir.rpartition('/')[0]}/sf0.1"
