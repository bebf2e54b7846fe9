"""Small test corpora with edge-case rows. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "node",
    "root",
    "leader",
    "draw",
    "shard",
    "origin",
    "lines",
    "dropped",
    "label",
    "score",
    "cell",
    "id",
    "vector",
    "host",
    "votes",
    "has_at",
    "m",
    "s",
    "c",
    "document",
    "a.b c",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two Words",
    "ÄÖ É MIXED case with wide spaces 😀 𝒳 and\x00a zero",
    "  leading,   repeated \n\n and trailing white space \r\n ",
    "it's <|endoftext|> they'll 12 345 !!\n\n\n word   x　y 中文 \u0085z",
]


def generate_text(seed: int, length: int, vocab_size: int = 5000) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word_id = int(vocab_size ** rng.random())
        return "".join(
            "ta ne ri so lu ka mi do fe pu".split()[int(d)] for d in str(word_id)
        )

    return " ".join(
        generate_word() + "." * (index % 12 == 11) for index in range(length)
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    sources: Sequence[str | None] = ("web",),
) -> DataFrame:
    """Create a DataFrame from (id, text) rows, assigning sources round-robin."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    records = [
        {"doc_id": doc_id, "text": text, "source": sources[index % len(sources)]}
        for index, (doc_id, text) in enumerate(rows)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, each set to its own name."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
