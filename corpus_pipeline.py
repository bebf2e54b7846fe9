"""Corpus pipeline: filter, deduplicate, mix and pack raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the input directory. Its
output is materialized as Parquet in shared storage, so losing an executor recomputes at most part
of one stage. All stages except the last preserve their input columns, including extra ones, and
empty input produces empty output. See the individual operators for edge-case handling.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.cli import main
from gridtally.llm import queries
from gridtally.llm.frames import unpack_row_columns
from gridtally.llm.lines import dedup_lines
from gridtally.llm.mixing import cyclic_weights, mix_sources
from gridtally.llm.packing import pack_documents
from gridtally.llm.simhash import drop_near_duplicates
from gridtally.llm.tokens import read_vocabulary
from gridtally.llm.toxicity import drop_toxic
from gridtally.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or higher.

    The model is trained on the labels in ``sf_dir``. Null text is treated as empty.
    """
    return drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by at least three documents and update ``n_chars``.

    Each such line is kept in one document. Rows are never dropped, even if all their lines are
    removed. Null text stays null.
    """
    passthrough = F.struct("*").dropFields("text").alias("row")
    deduped_df = dedup_lines(docs.select("doc_id", "text", passthrough))
    overrides = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        overrides["n_chars"] = F.expr(
            "IF(n_dropped > 0, bigint(length(text)), row.n_chars)"
        )
    return deduped_df.select(unpack_row_columns(docs, **overrides))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster (3-word shingles, Hamming distance at most 3).

    All blank documents form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times to match the source weights, dropping blank ones."""
    return mix_sources(
        docs, cyclic_weights(queries.SOURCE_WEIGHTS), **queries.MIX_SETTINGS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ids into 2048-token sequences. Upsampled copies are each packed."""
    pieces_df = pack_documents(docs, read_vocabulary())
    return pieces_df.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in the input directory and return the packed pieces."""
    df = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df


if __name__ == "__main__":
    sys.exit(main(jobs={"run": run}))
