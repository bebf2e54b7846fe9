"""Approximate nearest-neighbour search over windows of all households' history.

Each window gets a locality-sensitive hash (LSH) code: its quantised mean (``band``), followed by
the signs of its cosine transform from low to high frequency. Exact counts per code are used to
range-partition the windows, in code order, into equal-sized buckets. No bucket is underfilled, and
skewed codes are spread over many buckets. Each series' latest window probes the buckets near its
own code and near several jittered codes (Panigrahy, 2006). Results are independent of partitioning
and batching, and the cost per probe is constant at any scale.

Consecutive windows overlap in all but one value, so they aren't shuffled individually. Adjacent
buckets are grouped into a shard, called a ``shelf``. Each series sends a shelf the values it needs
only once, and the windows are reconstructed in the task that compares them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from gridtally.domain import SEED
from gridtally.functions.expressions import aliased_exprs, over
from gridtally.models.moments import as_matrix
from gridtally.operators.joins import join_lookup
from gridtally.operators.series import PackedSeries
from gridtally.operators.tasks import task_count
from gridtally.sources.scratch import materialize

_ENTRY = "lclid string, start int, probe int, band int, signs long"
_PARCEL = (
    "shelf int, lclid string, buckets array<int>, days array<date>, added array<int>,"
    " values array<double>"
)
_MATCH = "lclid string, match_lclid string, match_day date, match_kwh double, distance double"

_BANDS_PER_DOUBLING = 8
_MAX_SIGNS = 40
_PROBES_AT_ONCE = 256

# Fewer shelves mean fewer duplicated values, but each task holds a whole shelf in memory.
_MIN_SHELVES = 48
_MAX_SHELF_WINDOWS = 2_000_000


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters. More ``probes`` or larger buckets improve recall."""

    length: int = 24
    matches: int = 5
    probes: int = 8
    bucket_size: int = 2048
    jitter: float = 0.7
    seed: int = SEED

    @property
    def signs(self) -> int:
        return min(self.length - 1, _MAX_SIGNS)


def nearest_windows(
    series: PackedSeries, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find the historical windows, from any household, nearest to each household's latest window.

    Returns ``lclid``, the 1-based rank (``place``), the matched window's household, next day and
    next value (``match_lclid``, ``match_day``, ``match_kwh``) and the exact Euclidean ``distance``.
    """
    series_df = series.packed.filter(f"size(days) >= {search.length}").select(
        "lclid", "days", "values"
    )
    codes_df = materialize(
        series_df.drop("days").mapInArrow(
            partial(_encode_windows, search=search), _ENTRY
        )
    )
    num_windows = codes_df.filter("probe IS NULL").count()
    num_buckets = max(num_windows // search.bucket_size, 1)
    num_shelves = min(
        max(math.ceil(num_windows / _MAX_SHELF_WINDOWS), _MIN_SHELVES), num_buckets
    )
    by_household = _assign_buckets(codes_df, search, num_windows, num_buckets).groupBy(
        "lclid"
    )
    assignments = by_household.agg(
        *aliased_exprs(visits=f"collect_list(bigint(start) * {num_buckets} + bucket)")
    )
    pack = partial(
        _pack_windows, length=search.length, buckets=num_buckets, shelves=num_shelves
    )
    packed_df = series_df.join(assignments, "lclid").mapInArrow(pack, _PARCEL)

    def search_shelf(shelf: pa.Table) -> pa.Table:
        bucket_tables = _unpack_buckets(shelf, search.length)
        return pa.concat_tables(
            _search_bucket(bucket, search.matches) for bucket in bucket_tables
        )

    rank_window = over(["lclid"], "distance, match_lclid, match_day")
    return (
        packed_df.repartitionById(
            min(task_count(series_df.sparkSession, num_windows), num_shelves), "shelf"
        )
        .groupBy("shelf")
        .applyInArrow(search_shelf, _MATCH)
        .repartition("lclid")
        .distinct()
        .selectExpr("lclid", f"row_number() {rank_window} AS place", "* EXCEPT (lclid)")
        .filter(f"place <= {search.matches}")
    )


def _assign_buckets(
    codes_df: DataFrame, search: SearchConfig, total: int, buckets: int
) -> DataFrame:
    """Assign each window to a ``bucket``, and each probe to the two buckets nearest its code."""
    unused_bits = max(search.signs - buckets.bit_length(), 0)
    codes_df = codes_df.selectExpr("*", f"shiftright(signs, {unused_bits}) AS shape")
    code_counts = codes_df.groupBy("band", "shape").agg(
        *aliased_exprs(size="count_if(probe IS NULL)")
    )
    bands_df = code_counts.groupBy("band").agg(*aliased_exprs(size="sum(size)"))
    bands_df = bands_df.selectExpr(
        "band", f"sum(size) {over(order='band')} - size AS below"
    )
    offset_expr = f"below + sum(size) {over(['band'], 'shape')} - size AS first"
    code_offsets = materialize(
        code_counts.join(bands_df, "band").selectExpr(
            "band", "shape", "size", offset_expr
        )
    )

    position_expr = "first + pmod(xxhash64(lclid, start, probe), greatest(size, 1))"
    fractional_bucket = f"({position_expr} + 0.5D) * {buckets} / {max(total, 1)}"
    side_expr = "explode(IF(probe IS NULL, array(0D), array(-0.5D, 0.5D))) AS side"
    bucket_expr = f"int(least(greatest(floor({fractional_bucket} + side), 0), {buckets - 1})) AS bucket"
    joined_df = join_lookup(codes_df, code_offsets, ["band", "shape"])
    return joined_df.selectExpr("*", side_expr).selectExpr(
        "lclid", "start", bucket_expr
    )


def _encode_windows(
    batches: Iterator[pa.RecordBatch], search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Compute LSH codes for every window that has a next value and each series' numbered probes."""
    noise = np.random.default_rng(search.seed).normal(
        size=(search.probes, search.length)
    )
    noise[0] = 0
    frequencies = np.arange(1, search.signs + 1)
    dct_basis = np.cos(
        np.pi * np.outer(np.arange(search.length) + 0.5, frequencies) / search.length
    )

    def encode_series(lclid: pa.Scalar, values: pa.ListScalar) -> pa.RecordBatch:
        history = sliding_window_view(values.values.to_numpy(), search.length)
        # Jitter only affects a probe's code; distances are computed from the original window.
        windows = np.vstack(
            [history[:-1], history[-1] + noise * search.jitter * history[-1].std()]
        )
        indices = np.arange(len(windows), dtype=np.int32)
        latest_index = len(history) - 1
        log_levels = np.arcsinh(4 * windows.mean(axis=1)) / np.log(2)
        return pa.record_batch(
            {
                "lclid": pa.repeat(lclid, len(windows)),
                "start": np.minimum(indices, latest_index),
                "probe": pa.array(indices - latest_index, mask=indices < latest_index),
                "band": np.floor(log_levels * _BANDS_PER_DOUBLING).astype(np.int32),
                "signs": ((windows - windows[:, :1]) @ dct_basis > 1e-9)
                @ (1 << (frequencies[::-1] - 1)),
            }
        )

    for batch in batches:
        yield from map(encode_series, batch["lclid"], batch["values"])


def _pack_windows(
    batches: Iterator[pa.RecordBatch], length: int, buckets: int, shelves: int
) -> Iterator[pa.RecordBatch]:
    """Pack windows into one row per series and shelf, with their ``buckets`` and next ``days``.

    Each window spans its own values plus the next one. Only values not covered by the previous
    span are appended to ``values``, and ``added`` records how many. The latest window has a null
    day and a placeholder for its next value.
    """
    span_length = length + 1

    def pack_series(
        lclid: pa.Scalar,
        days: pa.ListScalar,
        values: pa.ListScalar,
        assignments: pa.ListScalar,
    ) -> pa.RecordBatch:
        starts, bucket_ids = np.divmod(
            np.unique(assignments.values.to_numpy()), buckets
        )
        shelf_ids = bucket_ids * shelves // buckets
        order = np.argsort(shelf_ids, kind="stable")
        starts = starts[order]
        bucket_ids = bucket_ids[order]
        shelf_ids = shelf_ids[order]
        shelf_starts = np.flatnonzero(np.diff(shelf_ids, prepend=-1))
        added_counts = np.minimum(np.diff(starts, prepend=0), span_length)
        added_counts[shelf_starts] = span_length
        ends = np.cumsum(added_counts)
        offsets = np.append(shelf_starts, len(starts))
        value_indices = np.arange(ends[-1]) + np.repeat(
            starts + span_length - ends, added_counts
        )
        next_days = days.values.take(
            pa.array(starts + length, mask=starts + length == len(days))
        )
        to_lists = pa.ListArray.from_arrays
        return pa.record_batch(
            {
                "shelf": shelf_ids[shelf_starts].astype(np.int32),
                "lclid": pa.repeat(lclid, len(shelf_starts)),
                "buckets": to_lists(offsets, bucket_ids.astype(np.int32)),
                "days": to_lists(offsets, next_days),
                "added": to_lists(offsets, added_counts.astype(np.int32)),
                "values": to_lists(
                    np.append(0, ends)[offsets],
                    np.append(values.values, 0)[value_indices],
                ),
            }
        )

    for batch in batches:
        yield from map(
            pack_series, *batch.select(["lclid", "days", "values", "visits"]).columns
        )


def _unpack_buckets(shelf: pa.Table, length: int) -> Iterator[pa.Table]:
    """Reconstruct windows from a shelf's packed rows, yielding one table per bucket."""
    bucket_ids, days, added_counts, values = (
        pc.list_flatten(shelf[name]).combine_chunks()
        for name in ("buckets", "days", "added", "values")
    )
    lclids = shelf["lclid"].combine_chunks()
    series_indices = np.arange(len(lclids)).repeat(
        pc.list_value_length(shelf["buckets"]).to_numpy()
    )
    starts = np.cumsum(added_counts.to_numpy()) - length - 1
    spans = sliding_window_view(values.to_numpy(), length + 1)
    order = np.argsort(bucket_ids.to_numpy(), kind="stable")
    for window_indices in np.split(
        order, np.flatnonzero(np.diff(bucket_ids.to_numpy()[order])) + 1
    ):
        bucket_spans = spans[starts[window_indices]]
        yield pa.table(
            {
                "lclid": lclids.take(series_indices[window_indices]),
                "day": days.take(window_indices),
                "kwh": bucket_spans[:, -1],
                "window": pa.FixedSizeListArray.from_arrays(
                    bucket_spans[:, :-1].ravel(), length
                ),
            }
        )


def _search_bucket(bucket: pa.Table, count: int) -> pa.Table:
    """Find up to ``count`` nearest historical windows for each query (latest) window in a bucket."""
    bucket = bucket.sort_by([("lclid", "ascending"), ("day", "ascending")])
    is_query = bucket["day"].is_null()
    queries = bucket.filter(is_query)
    candidates = bucket.filter(pc.invert(is_query))
    count = min(count, len(candidates))
    neighbours = np.empty((len(queries), count), int)
    distances = np.empty((len(queries), count))
    if neighbours.size:
        latest, history = (
            as_matrix(table["window"].combine_chunks())
            for table in (queries, candidates)
        )
        squared_norms = np.einsum("ij,ij->i", history, history)
        for start in range(0, len(latest), _PROBES_AT_ONCE):
            batch = slice(start, start + _PROBES_AT_ONCE)
            scores = squared_norms - 2 * latest[batch] @ history.T
            neighbours[batch] = np.argpartition(scores, count - 1, axis=1)[:, :count]
            distances[batch] = np.linalg.norm(
                history[neighbours[batch]] - latest[batch, None], axis=2
            )
    matches = candidates.select(["lclid", "day", "kwh"]).take(neighbours.ravel())
    return pa.table(
        {
            "lclid": queries["lclid"].take(np.arange(len(queries)).repeat(count)),
            **{f"match_{name}": matches[name] for name in matches.column_names},
            "distance": distances.ravel(),
        }
    )
