"""Helpers that run streaming queries until all available input is processed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridtally.sources.outputs import Outputs


def for_each_batch(
    stream: DataFrame,
    outputs: Outputs,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call ``process_batch(df, load)`` for each new micro-batch.

    A micro-batch that is retried after a restart has the same rows and the same load ID.
    """
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(df, f"batch{batch_id}")
    )
    _await_queries([_start_query(writer, outputs, name)])


def append_to_tables(
    streams: Mapping[str, DataFrame], outputs: Outputs
) -> dict[str, DataFrame]:
    """Append each stream exactly once to its named Parquet table, then read the tables back."""
    queries = []
    try:
        for name, stream in streams.items():
            writer = stream.writeStream.format("parquet").option(
                "path", (outputs.folder / name).path
            )
            queries.append(_start_query(writer, outputs, name))
    finally:
        _await_queries(queries)
    spark = outputs.folder.spark
    return {
        name: spark.read.schema(stream.schema).parquet((outputs.folder / name).path)
        for name, stream in streams.items()
    }


def _start_query(
    writer: DataStreamWriter, outputs: Outputs, name: str
) -> StreamingQuery:
    checkpoint = outputs.folder / "_checkpoints" / name
    return (
        writer.option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .start()
    )


def _await_queries(queries: Sequence[StreamingQuery]) -> None:
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
