"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and vantage-point trees.

Texts are read once and never shuffled during clustering. Fingerprints are deduplicated before the
search, and each shard returns a spanning forest instead of all matching pairs, so the cost of a
duplicate cluster is linear in its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.expressions import aliased_exprs
from gridtally.llm.components import (
    LINK_SCHEMA,
    assign_component_leaders,
    compute_star_edges,
)
from gridtally.llm.frames import ROW_KEY, bounded_sample, skew_safe_lookup_join
from gridtally.llm.texts import SPACE, Words, is_space, map_text_chunks, to_spaced_utf8
from gridtally.llm.vantage import (
    find_shard_edges,
    route_to_shards,
    forest_metrics,
    build_vp_tree,
)
from gridtally.sources.scratch import materialize

HASH_SEED = 42

# Number of fingerprints sampled per shard to build the top levels of the trees.
_SAMPLES_PER_SHARD = 32
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a whole text as a signed 64-bit integer.

    A-Z is lowercased and words are split on ASCII whitespace. A bit is set if it is set in over
    half of the XXH64 hashes of the space-joined shingles, including duplicates. A text with too
    few words forms a single shingle, and a null or blank text has fingerprint 0.
    """
    return map_text_chunks(
        partial(_compute_fingerprints, width=shingle_words), "long", text
    )


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits; the
    search is exact. ``component_id`` is the smallest id in the connected component. Null and blank
    texts share a component. Rows with a duplicate or null id are clustered by text like any other,
    and ``component_id`` is null only if all ids in the component are. Other columns are ignored.
    """
    members = skew_safe_lookup_join(
        *_fingerprint_and_cluster(docs, shingle_words, max_distance), "node"
    )
    return members.selectExpr(
        "key.doc_id", "node AS fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unchanged row per :func:`cluster_by_simhash` cluster, by smallest id."""
    _, nodes = _fingerprint_and_cluster(docs, shingle_words, max_distance)
    leaders = materialize(nodes.selectExpr("leader AS key").distinct())
    # Match the key types so the join needs no cast and the window can reuse its partitioning.
    join_key = F.expr(ROW_KEY).cast(leaders.schema["key"].dataType).alias("key")
    leader_rows = docs.select(F.struct("*").alias("row"), join_key).join(
        leaders, "key", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        leader_rows.withColumn("repeat_no", row_number)
        .filter("repeat_no = 1")
        .select("row.*")
    )


def find_hamming_edges(
    nodes: DataFrame,
    max_distance: int,
    shard_size: int | None = None,
    max_sample: int = 1_000_000,
) -> DataFrame:
    """Return edges that give the same components as all pairs within ``max_distance`` bits.

    ``node`` holds distinct fingerprints. The top levels of the trees are built from a sample of at
    most ``max_sample`` of them. The leaves are overlapping shards of about ``shard_size``
    fingerprints, which by default grows with the square root of the fingerprint count. The sample
    only balances the shards and does not affect the result.
    """
    num_nodes = nodes.count()
    shard_size = shard_size or max(1024, 8 * math.isqrt(num_nodes))
    sample_size = min(max_sample, _SAMPLES_PER_SHARD * num_nodes // shard_size)
    sample_df = bounded_sample(
        nodes.select("node"), F.xxhash64("node"), sample_size, num_nodes
    )
    sample = sample_df.toArrow()["node"].to_numpy().view(np.uint64)
    metrics = forest_metrics(max_distance)
    rng = np.random.default_rng(0)
    forest = [
        build_vp_tree(sample, tree_metrics, _SAMPLES_PER_SHARD, count(), rng)
        for tree_metrics in metrics
    ]

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for tree_id, tree in enumerate(forest):
                shard_ids, shard_members = zip(
                    *route_to_shards(tree, batch["node"].to_numpy().view(np.uint64))
                )
                shard_column = np.repeat(
                    shard_ids, [len(members) for members in shard_members]
                )
                columns = (
                    np.full_like(shard_column, tree_id),
                    shard_column,
                    np.concatenate(shard_members).view(np.int64),
                )
                yield pa.record_batch(list(columns), names=["tree", "shard", "node"])

    def search_shard(shard: pa.Table) -> pa.Table:
        fingerprints = np.sort(shard["node"].to_numpy().view(np.uint64))
        tree_metrics = metrics[shard["tree"][0].as_py()]
        edge_batches = find_shard_edges(
            fingerprints, tree_metrics, max_distance, np.random.default_rng(0)
        )
        pairs = np.concatenate(
            [np.empty((2, 0), np.uint64), *edge_batches], axis=1
        ).view(np.int64)
        return pa.table(list(compute_star_edges(*pairs)), names=["node", "root"])

    sharded_df = nodes.select("node").mapInArrow(
        assign_shards, "tree long, shard long, node long"
    )
    return sharded_df.groupBy("tree", "shard").applyInArrow(search_shard, LINK_SCHEMA)


def _fingerprint_and_cluster(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and fingerprint (``node``), and each node's minimum cluster key."""
    node = fingerprint(F.col("text"), shingle_words).alias("node")
    fingerprints = materialize(docs.select(F.expr(ROW_KEY).alias("key"), node))
    nodes = materialize(
        fingerprints.groupBy("node").agg(*aliased_exprs(leader="min(key)"))
    )
    return fingerprints, assign_component_leaders(
        nodes, find_hamming_edges(nodes, max_distance)
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    hashes, text_indices = _shingle_hashes(texts, width)
    majority_threshold = np.bincount(text_indices, minlength=len(texts))[:, None] / 2
    bits = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        counts = np.bincount(256 * text_indices + byte, minlength=256 * len(texts))
        bits.append(counts.reshape(-1, 256) @ _BYTE_TO_BITS > majority_threshold)
    return pa.array(np.packbits(np.hstack(bits), bitorder="little").view("<i8"))


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle and the index of the text it came from."""
    data, bounds = to_spaced_utf8(pc.ascii_lower(texts))
    in_word = ~is_space(data)
    words = Words.find(data, bounds, in_word)
    # Normalise to one space after each word so that every shingle is a contiguous byte slice.
    normalised = np.where(in_word, data, SPACE)[in_word | np.roll(in_word, 1)].tobytes()
    offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])
    text_indices = words.owners()
    start_word = np.arange(len(text_indices))
    end_word = np.minimum(start_word + width, words.firsts[text_indices + 1])
    is_shingle = (end_word == start_word + width) | (
        start_word == words.firsts[text_indices]
    )
    starts = offsets[start_word[is_shingle]]
    ends = offsets[end_word[is_shingle]] - 1
    shingles = (
        normalised[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    return np.fromiter(hashes, "<u8", len(starts)), text_indices[is_shingle]
