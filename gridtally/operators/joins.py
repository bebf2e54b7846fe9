"""Skew-aware joins between a large fact table and a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.expressions import is_in
from gridtally.sources.scratch import materialize

# A key is hot if it may account for this fraction of the rows, giving at most 500 hot keys.
HOT_SHARE = 0.002

# Maximum lookup size per shuffle partition for a shuffled hash join, as hash tables can't spill.
_MAX_HASHED_BYTES = 4 * 2**20


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join to a lookup table without sending all rows of a hot key to one task.

    A small lookup is broadcast. Otherwise, one pass over the join keys detects hot keys, whose rows
    are salted across all shuffle partitions; only their lookup rows are replicated. A shuffled hash
    join then holds just one lookup partition per task, falling back to a sort-merge join if the
    partitions are too large. Streaming input can't be scanned up front, so it relies on adaptive
    query execution to split skewed partitions.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup join is inner or left, not {how}")
    keys = list(keys)
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    if df.isStreaming:
        return df.join(lookup_df, keys, how)
    salted_df, replicated_df = salt_hot_keys(df, lookup_df, keys)
    if _estimate_size_bytes(lookup_df) <= _MAX_HASHED_BYTES * _get_shuffle_partitions(
        df
    ):
        replicated_df = replicated_df.hint("shuffle_hash")
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> str:
    """Detect hot keys in one pass and return a SQL predicate that matches their rows."""
    dtypes = dict(df.dtypes)
    key_hash = f"xxhash64({', '.join(f'CAST({key} AS {dtypes[key]})' for key in keys)})"
    hot_hashes = (
        df.selectExpr(f"{key_hash} AS key").freqItems(["key"], HOT_SHARE).first()[0]
    )
    return is_in(key_hash, hot_hashes)


def salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], is_hot: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column that spreads out hot keys, and replicate their lookup rows per salt.

    Pass a precomputed :func:`has_hot_key` predicate as ``is_hot`` to avoid an extra scan.
    """
    num_salts = (
        f"IF({is_hot or has_hot_key(df, keys)}, {4 * _get_shuffle_partitions(df)}, 1)"
    )
    # The input partition and the day are both stable across task retries.
    salt_seed = (
        "hash(spark_partition_id(), day)"
        if "day" in df.columns
        else "spark_partition_id()"
    )
    salted_df = df.selectExpr("*", f"pmod({salt_seed}, {num_salts}) AS salt")
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS salt"
    )
    return salted_df, replicated_df


def materialize_if_shuffled(joined: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Materialize a join result for reuse, unless ``lookup_df`` can be broadcast.

    A broadcast join is cheaper to recompute than to store. A shuffle join is materialized so that
    the readings are shuffled only once.
    """
    return joined if can_broadcast(lookup_df) else materialize(joined)
