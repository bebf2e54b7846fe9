"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.expressions import is_in
from gridtally.operators.joins import HOT_SHARE, can_broadcast

# Composite key that distinguishes rows with duplicate or null ids. Sorts by id, with nulls last.
ROW_KEY = "struct(doc_id IS NULL AS anonymous, doc_id, xxhash64(text) AS text_hash)"


def word_count(text_col: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""
    num_words = F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(num_words, F.lit(0)).cast("long")


def unpack_row_columns(docs: DataFrame, **overrides: Column) -> list[Column]:
    """Unpack the columns of ``docs`` from the ``row`` struct; ``overrides`` replace or append.

    Operators nest their input columns in that struct to avoid name collisions with their own.
    """
    columns = {name.lower(): F.col("row")[name].alias(name) for name in docs.columns}
    return list(
        (
            columns | {name: value.alias(name) for name, value in overrides.items()}
        ).values()
    )


def skew_safe_lookup_join(
    df: DataFrame, lookup: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a lookup table with unique keys, without shuffling hot keys.

    A lookup within the broadcast threshold is broadcast in full. Otherwise, only its rows for the
    hot keys (at most ``1 / HOT_SHARE``) are broadcast, and the remaining keys use a shuffle join.
    """
    if can_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(join_keys), how)
    key_hash = f"xxhash64({', '.join(join_keys)})"
    hot_hashes = (
        df.selectExpr(f"{key_hash} AS key").freqItems(["key"], HOT_SHARE).first()[0]
    )
    is_hot = F.expr(is_in(key_hash, hot_hashes))
    hot_df = df.filter(is_hot).join(
        F.broadcast(lookup.filter(is_hot)), list(join_keys), how
    )
    return hot_df.unionByName(
        df.filter(~is_hot).join(lookup.filter(~is_hot), list(join_keys), how)
    )


def bounded_sample(
    df: DataFrame, row_hash: Column, sample_size: int, row_count: int
) -> DataFrame:
    """Sample up to ``sample_size`` of ``row_count`` rows, taking the smallest 64-bit ``row_hash``.

    The result is independent of partitioning. A pre-filter reduces the input to slightly more than
    ``sample_size`` rows, which bounds the total output of the tasks.
    """
    fraction = (1.2 * sample_size + 100) / max(row_count, 1)
    if fraction < 1:
        df = df.filter(row_hash < F.lit(int(fraction * 2**64) - 2**63))
    return df.orderBy(row_hash).limit(sample_size)
