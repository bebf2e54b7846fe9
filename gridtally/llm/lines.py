"""Line-level deduplication of boilerplate such as menus, notices and licence lines.

Lines are split on ``\\n`` and compared by 128-bit hash after trimming ASCII whitespace and
lowercasing A-Z. Only hashes are indexed; texts are shuffled at most once, to join them with the
line numbers to drop.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.expressions import aliased_exprs
from gridtally.llm.frames import skew_safe_lookup_join, unpack_row_columns
from gridtally.llm.line_index import LineIndex
from gridtally.llm.texts import map_text_chunks
from gridtally.sources.scratch import materialize


def dedup_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4
) -> DataFrame:
    """Remove common lines from each row of ``docs``, and add ``n_lines`` and ``n_dropped``.

    A line of at least ``min_chars`` code points that appears in at least ``min_docs`` documents is
    kept only in the one with the largest id. The corpus is added to a :class:`LineIndex` in
    ``batches`` id ranges, in descending order; the number of batches doesn't affect the result.

    A null or empty text counts as one empty line and is unchanged. A text becomes empty if all its
    lines are dropped. Rows that share an id count as one document and are each cleaned. The same
    applies to rows with a null id, which sorts below all other ids.
    """
    occurrences = materialize(line_occurrences(docs, min_chars))
    quantiles = [i / batches for i in range(batches)]
    lower_bounds = (
        occurrences.agg(F.percentile_approx("doc_id", quantiles)).first()[0] or []
    )
    index = LineIndex(docs.sparkSession)
    remaining = occurrences
    for lower_bound in sorted(set(lower_bounds[1:]), reverse=True):
        index.add(
            remaining.filter(F.col("doc_id") >= lower_bound), f"from {lower_bound}"
        )
        remaining = occurrences.filter(
            (F.col("doc_id") < lower_bound) | F.isnull("doc_id")
        )
    index.add(remaining, "rest")
    duplicates = index.repeats()
    return _drop_lines(docs, duplicates, _find_common_lines(duplicates, min_docs))


def dedup_new_batch(
    docs: DataFrame,
    index: LineIndex,
    batch_id: str,
    min_chars: int = 20,
    min_docs: int = 3,
) -> DataFrame:
    """Incrementally deduplicate a new batch against ``index``, as in :func:`dedup_lines`.

    Earlier batches count towards ``min_docs`` and keep the lines that first appeared in them.
    """
    if batch_id not in index.batches:
        index.add(materialize(line_occurrences(docs, min_chars)), batch_id)
    batch_duplicates = index.repeats(batch_id)
    matches = skew_safe_lookup_join(
        index.repeats(), batch_duplicates.select("line_hash").distinct(), "line_hash"
    )
    return _drop_lines(docs, batch_duplicates, _find_common_lines(matches, min_docs))


def line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the hash, row key and zero-based number of each line of at least ``min_chars``."""
    hashes = map_text_chunks(
        partial(_line_hashes, min_chars=min_chars), "array<binary>", F.col("text")
    )
    rows = docs.select(
        *aliased_exprs(doc_id="bigint(doc_id)", text_hash="xxhash64(text)"), hashes
    )
    lines = rows.toDF("doc_id", "text_hash", "hashes").selectExpr(
        "doc_id", "text_hash", "posexplode_outer(hashes) AS (line_no, line_hash)"
    )
    return lines.filter("line_hash IS NOT NULL")


def _line_hashes(texts: pa.Array, min_chars: int) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    normalised = pc.ascii_lower(pc.ascii_trim_whitespace(lines.values))
    is_short = pc.utf8_length(normalised).to_numpy() < min_chars
    hashes = [
        xxhash.xxh3_128_digest(line)
        for line in normalised.cast(pa.binary()).to_pylist()
    ]
    return pa.ListArray.from_arrays(
        lines.offsets, pa.array(hashes, pa.binary(), mask=is_short)
    )


def _find_common_lines(duplicates: DataFrame, min_docs: int) -> DataFrame:
    line_doc_pairs = duplicates.select("line_hash", "doc_id").distinct()
    non_owner_counts = line_doc_pairs.groupBy("line_hash").count()
    return materialize(
        non_owner_counts.filter(F.col("count") + 1 >= min_docs).select("line_hash")
    )


def _drop_lines(
    docs: DataFrame, duplicates: DataFrame, common_lines: DataFrame
) -> DataFrame:
    by_doc = skew_safe_lookup_join(duplicates, common_lines, "line_hash").groupBy(
        "doc_id", "text_hash"
    )
    lines_to_drop = materialize(
        by_doc.agg(*aliased_exprs(dropped="collect_set(line_no)"))
    )
    join_condition = F.expr("row.doc_id <=> doc_id AND xxhash64(row.text) = text_hash")
    rows = docs.selectExpr("struct(*) AS row").join(
        lines_to_drop, join_condition, "left"
    )
    rows = rows.withColumn("lines", F.expr(r"split(coalesce(row.text, ''), '\n', -1)"))
    retained_lines = "transform(array_except(sequence(0, size(lines) - 1), dropped), place -> lines[place])"
    return rows.select(
        unpack_row_columns(
            docs,
            text=F.expr(
                rf"IF(dropped IS NULL, row.text, array_join({retained_lines}, '\n'))"
            ),
            n_lines=F.expr("bigint(size(lines))"),
            n_dropped=F.expr("bigint(IF(dropped IS NULL, 0, size(dropped)))"),
        )
    )
