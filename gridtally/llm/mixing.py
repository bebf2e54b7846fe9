"""Weighted source mixing using Sainte-Lague apportionment of fixed-size token blocks.

The token budget is split into blocks, which are allocated by highest quotient to the sources and
then to each source's shards. Each shard selects documents in seeded random order until its quota
is filled, making additional passes if the quota exceeds the shard's size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.expressions import literal, aliased_exprs, over
from gridtally.llm.frames import skew_safe_lookup_join, unpack_row_columns, word_count
from gridtally.sources.scratch import materialize

# A shard holds about this many documents, or the square root of its source's document count if
# that is larger. This keeps both shard size and shard count sublinear in the size of the source.
MIN_SHARD_DOCUMENTS = 256

_RESULT_COLUMNS = ("size", "source_size", "target", "copies", "taken")
_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Assign weights by source name. Unlisted sources get no weight."""
    cases = (
        f"WHEN source <=> {literal(name)} THEN {literal(w)}"
        for name, w in weights.items()
    )
    return F.expr(f"CASE {' '.join(cases)} END" if weights else "0")


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources in code point order, with the null source last."""
    source_index = f"(row_number() {over(order='source NULLS LAST')} - 1)"
    return F.expr(f"{literal(weights)}[{source_index} % {len(weights)}]")


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_copies: int = 1,
    block_tokens: int = 64,
    size: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """Return every row of ``docs`` with the number of ``copies`` to include in the mix.

    The budget is ``budget_share`` times the total token count. It is split by ``weight``, an
    expression over one row per ``source`` with its ``source_size``. Each ``target`` is capped at
    ``max_copies`` times the source's size, and the excess is redistributed to the other sources.
    ``size`` is a row's token count (its word count by default), and ``taken`` is size times copies.
    Documents are never split, so a shard can miss its quota by up to half a document. The plan is
    deterministic for a given seed, regardless of partitioning.

    A null source is treated as a separate source. Null and negative weights and sizes count as 0,
    and rows of size 0, such as null or empty texts, get no copies. Duplicate rows and rows with a
    null id are treated like any other. Tied quotients go to the source that sorts first.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.struct("source").alias("origin"),
        F.greatest(word_count() if size is None else size, F.lit(0))
        .cast("long")
        .alias("size"),
    ).withColumn("draw", F.xxhash64(F.lit(seed), "row.doc_id", "size"))
    num_shards = f"ceil(count(*) / greatest({MIN_SHARD_DOCUMENTS}, sqrt(count(*))))"
    shard_counts = materialize(
        rows.groupBy("origin").agg(*aliased_exprs(shards=num_shards))
    )
    rows = skew_safe_lookup_join(rows, shard_counts, "origin").withColumn(
        "shard", F.pmod("draw", "shards")
    )

    shard_sizes = materialize(
        rows.groupBy("origin", "shard").agg(*aliased_exprs(shard_size="sum(size)"))
    )
    sources = shard_sizes.groupBy("origin").agg(
        *aliased_exprs(source_size="sum(shard_size)")
    )
    weighted = sources.select("*", "origin.source").withColumn("weight", weight)
    targets = add_capped_targets(weighted, budget_share, max_copies)
    total_blocks = f"bigint(round(sum(target) {over()} / {block_tokens}))"
    by_source = allocate_sainte_lague(
        targets, "target", total_blocks, "source NULLS LAST"
    )
    by_source = by_source.selectExpr(
        "origin", "source_size", "target", "seats AS source_blocks"
    )
    by_shard = skew_safe_lookup_join(shard_sizes, materialize(by_source), "origin")
    quotas = allocate_sainte_lague(
        by_shard, "shard_size", "source_blocks", "shard", within=["origin"]
    )

    plan = _select_blocks(
        skew_safe_lookup_join(rows, materialize(quotas), "origin", "shard"),
        block_tokens,
    )
    return plan.select(
        unpack_row_columns(docs, **{name: F.col(name) for name in _RESULT_COLUMNS})
    )


def mix_sources(docs: DataFrame, weight: Column, **plan_options: float) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as :func:`plan_mix` specifies."""
    wrapped = docs.select("doc_id", "source", F.struct("*").alias("document"))
    plan = plan_mix(wrapped, weight, size=word_count("document.text"), **plan_options)
    return plan.selectExpr("inline(array_repeat(document, int(copies)))")


def add_capped_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling: weight times a common level, up to its cap.

    Sources saturate in order of cap per weight. For each prefix of that order, capping the prefix
    and splitting the remaining budget gives a candidate level; the largest uses the whole budget.
    """
    sources = sources.withColumn("weight", F.expr("greatest(double(weight), 0)"))
    with_caps = sources.withColumn(
        "cap", F.expr(f"IF(weight > 0, {max_copies} * source_size, 0)")
    )
    order = "try_divide(cap, weight), source"
    budget = f"{literal(float(budget_share))} * sum(source_size) {over()}"
    used_budget = f"(sum(cap) {over((), order, _CUMULATIVE_FRAME)} - cap)"
    remaining_weight = f"sum(weight) {over((), order, 'ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING')}"
    with_levels = with_caps.withColumn(
        "level", F.expr(f"try_divide({budget} - {used_budget}, {remaining_weight})")
    )
    target = F.expr(f"least(double(cap), weight * max(level) {over()})")
    return with_levels.withColumn("target", target).drop("cap", "level")


def allocate_sainte_lague(
    parties: DataFrame,
    votes: str,
    seats: str,
    tiebreaker: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the ``seats`` allocated to each party by the highest quotients votes / 1, 3, 5, ...

    With n parties, each allocation lies between the party's rounded share of ``seats - n`` and of
    ``seats + n``. Only the quotients between those bounds, about 3n, need to be ranked.
    """
    window = over(within)
    share = f"coalesce(try_divide({votes}, sum({votes}) {window}), 0)"
    with_bounds = parties.select(
        "*",
        *aliased_exprs(
            house_size=seats,
            sure=f"greatest(floor({share} * ({seats} - count(*) {window}) + 0.5), 0)",
            possible=f"floor({share} * ({seats} + count(*) {window}) + 0.5)",
        ),
    )
    candidates = with_bounds.selectExpr(
        "*", f"house_size - sum(sure) {window} AS contested"
    ).selectExpr("*", "explode(sequence(sure, possible)) AS held")
    rank = (
        f"row_number() {over(within, f'{votes} / (2 * held + 1) DESC, {tiebreaker}')}"
    )
    ranked = candidates.selectExpr("*", f"{votes} > 0 AND {rank} <= contested AS won")
    return ranked.groupBy(*parties.columns).agg(
        *aliased_exprs(seats="min(sure) + count_if(won)")
    )


def _select_blocks(rows: DataFrame, block_tokens: int) -> DataFrame:
    """Convert each shard's block quota (``seats``) into per-document copy counts.

    The quota covers zero or more full passes over the shard's documents, plus a partial pass. If
    the last block ends mid-document, the unselected document closest in size to the remaining gap
    is added, provided that it brings the total closer to the quota.
    """
    shard_keys = ["origin", "shard"]
    quota = f"least(seats * {block_tokens}, shard_size * ceil(try_divide(target, source_size)))"
    with_running_total = rows.select(
        "*",
        *aliased_exprs(
            reach=f"sum(size) {over(shard_keys, 'draw', _CUMULATIVE_FRAME)}",
            passes=f"{quota} DIV greatest(shard_size, 1)",
            rest=f"{quota} % greatest(shard_size, 1)",
        ),
    )
    gap = f"rest - max(IF(reach <= rest, reach, 0)) {over(shard_keys)}"
    fit = "IF(reach > rest AND size > 0 AND size < 2 * gap, struct(abs(size - gap), reach), NULL)"
    with_fit = with_running_total.withColumn("gap", F.expr(gap)).withColumn(
        "fit", F.expr(fit)
    )
    is_best_fit = f"(fit = min(fit) {over(shard_keys)}) IS TRUE"
    copies = F.expr(f"IF(size = 0, 0, passes + int(reach <= rest OR {is_best_fit}))")
    return with_fit.withColumn("copies", copies).withColumn(
        "taken", F.expr("size * copies")
    )
