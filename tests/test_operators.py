"""Tests that compare the operators with NumPy, pandas and hand-computed values."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from gridtally.errors import CheckFailedError
from gridtally.functions.expressions import create_literal_df
from gridtally.functions.labels import argmax, temperature_band_no
from gridtally.operators import ranks
from gridtally.operators.checks import assert_unique_days
from gridtally.operators.describe import (
    box_stats,
    compute_correlations,
    compute_histogram,
    get_head_and_tail,
)
from gridtally.operators.evaluation import compute_regression_metrics
from gridtally.operators.group_fits import fit_least_squares_per_group
from gridtally.operators.scaling import Standardizer
from gridtally.operators.series import THREE_DAYS_AHEAD, PackedSeries
from gridtally.operators.splits import exact_split, ranked_split
from gridtally.plans.quality import input_checks
from tests.support import assert_same_rows, collect_sorted_rows


def make_values_df(spark, values):
    return create_literal_df(spark, {"x": "double"}, [[value] for value in values])


def make_daily_df(spark, values):
    rows = [
        (date(2012, 1, 1) + timedelta(2 * n), value) for n, value in enumerate(values)
    ]
    return create_literal_df(spark, {"day": "date", "x": "double"}, rows[::-1])


def test_literal_df_preserves_exact_values(spark):
    row = (
        0.1 + 0.2,
        -math.inf,
        "it's a \\ and ${java:user.name}",
        date(2014, 2, 27),
        None,
        True,
    )
    dtypes = ("double", "double", "string", "date", "int", "boolean")
    assert collect_sorted_rows(
        create_literal_df(spark, dict(zip("abcdef", dtypes)), [row])
    ) == [row]


def test_temperature_bands_include_only_upper_bound(spark):
    bands_df = make_values_df(spark, [-20, -19.5, 5, 5.5, 40, 40.5, None]).select(
        temperature_band_no("x")
    )
    assert [row[0] for row in bands_df.collect()] == [None, 1, 1, 2, 6, None, None]


def test_argmax_breaks_ties_by_lowest_index(spark):
    assert (
        spark.sql("SELECT array(0.2, 0.4, 0.4) AS p").select(argmax("p")).first()[0]
        == 1
    )


def test_box_stats_match_hand_computed_values(spark):
    stats_df = box_stats(
        make_values_df(spark, [1, 2, 3, 10, None]), "x", outlier_label="x"
    )
    assert collect_sorted_rows(stats_df) == [
        (4, 4.0, 1.75, 2.5, 4.75, 1.0, 3.0, 1, [10.0])
    ]


@pytest.mark.parametrize(
    "values", [np.linspace(0.1, 0.7, 51).tolist(), [3.0, 3.0], [0.0, 10.0]]
)
def test_histogram_matches_numpy_at_bin_edges(spark, values):
    bins = (
        compute_histogram(make_values_df(spark, values), "x", 50)
        .toPandas()
        .sort_values("bin_no")
    )
    counts, edges = np.histogram(values, 50)
    assert list(bins["count"]) == list(counts)
    assert list(bins.lower_edge) == list(edges[:-1])


def test_correlation_is_pairwise_and_null_for_constant_column(spark):
    rows = [(1, 1, 0.1), (9, None, 0.1), (3, 2, 0.1), (4, 4, 0.1)]
    df = create_literal_df(spark, dict.fromkeys(["y", "x", "flat"], "double"), rows)
    correlations = collect_sorted_rows(compute_correlations(df, "y", ["x", "flat"]))
    assert correlations == [("flat", 4, None), ("x", 3, pytest.approx(13 / 14))]


def test_head_and_tail_overlap_for_short_series(spark):
    actual = collect_sorted_rows(
        get_head_and_tail(make_daily_df(spark, [7, 8, 9]), 2),
        "series_end",
        "place",
        "x",
    )
    assert actual == [("first", 1, 7), ("first", 2, 8), ("last", 1, 8), ("last", 2, 9)]


@pytest.fixture(scope="module")
def spread() -> pd.DataFrame:
    """Return groups that are skewed, wide-ranging in sign and magnitude, single-slice, or tiny."""
    rng = np.random.default_rng(3)
    groups = {
        "hot": np.append(np.zeros(1500), rng.gamma(2, 4, 3000).round(1)),
        "wide": rng.normal(size=802) * 10.0 ** rng.integers(-9, 9, 802),
        "narrow": 1e6 + rng.random(503) * 1e-3,
        "pair": [1.0, 100.0],
        "single": [-4.0],
    }
    return pd.concat(
        pd.DataFrame({"key": key, "x": values}) for key, values in groups.items()
    )


@pytest.mark.parametrize("max_sorted", [20, 10_000])
def test_sliced_percentiles_match_pandas_average_ranks(spark, spread, max_sorted):
    df = spark.createDataFrame(spread)
    distribution = ranks.Distribution.of(df, "x", ["key"], max_sorted=max_sorted)
    assert (
        distribution.counts.toPandas().value_counts(["key", "slice"]).max()
        <= max_sorted
    )
    actual = distribution.percentiles().toPandas().sort_values(["key", "value"])
    expected = spread.assign(
        percentile=spread.groupby("key").x.rank(pct=True)
    ).drop_duplicates()
    np.testing.assert_allclose(
        actual.percentile, expected.sort_values(["key", "x"]).percentile
    )


def test_sliced_box_stats_match_unsliced_box_stats(spark, spread):
    rng = np.random.default_rng(4)
    dense = pd.DataFrame({"key": "dense", "x": 100 + rng.standard_t(3, 20_000)})
    df = spark.createDataFrame(pd.concat([spread, dense])).withColumnRenamed(
        "x", "value"
    )
    actual_df = ranks.compute_exact_box_stats(df, ["key"])
    assert_same_rows(actual_df, box_stats(df, "value", ["key"]).drop("mean"))


@pytest.mark.parametrize("max_sorted", [0, 600, 10_000])
def test_quartiles_are_exact_above_and_below_sort_limit(spark, spread, max_sorted):
    df = spark.createDataFrame(spread)
    quartiles_df = ranks.compute_quartiles_per_key(
        df, "x", df.groupBy("key").count(), max_sorted
    )
    expected = spread.groupby("key").x.quantile([0.25, 0.5, 0.75]).unstack()
    actual = quartiles_df.toPandas().set_index("key").sort_index()
    np.testing.assert_allclose(actual, expected, rtol=1e-13)


def test_exact_split_is_exact_unbiased_for_duplicates_and_independent_of_partitioning(
    spark,
):
    columns = ("IF(id % 3 = 0, NULL, id) AS a", "IF(id < 9, id, NULL) AS b")
    df = spark.range(6001).selectExpr(*columns)
    split_rows = collect_sorted_rows(exact_split(df))
    assert [row[:2] for row in split_rows] == collect_sorted_rows(df)
    assert sum(split == "test" for *_, split in split_rows) == 1201
    duplicate_is_test = [
        split == "test" for a, b, split in split_rows if a is None and b is None
    ]
    assert 0.17 < np.mean(duplicate_is_test) < 0.23
    assert (
        collect_sorted_rows(
            exact_split(df.orderBy("a").repartition(5), max_task_rows=1)
        )
        == split_rows
    )
    assert collect_sorted_rows(exact_split(df, seed=1)) != split_rows


@pytest.mark.parametrize("split", [exact_split, ranked_split])
@pytest.mark.parametrize(("size", "tests"), [(0, 0), (1, 1), (15, 3), (16, 4)])
def test_split_holds_out_20_percent_rounded_up(spark, split, size, tests):
    df = spark.range(size)
    assignments = collect_sorted_rows(
        split(df, ["id"]) if split is ranked_split else split(df), "split"
    )
    assert (len(assignments), assignments.count(("test",))) == (size, tests)


def test_three_day_ahead_samples_have_expected_windows_targets_and_splits(spark):
    samples_df = PackedSeries.pack(make_daily_df(spark, range(141)), ["x"]).samples(
        THREE_DAYS_AHEAD
    )
    assert collect_sorted_rows(
        samples_df, "sample_no", "inputs", "target", "split"
    ) == [
        (n, list(range(n, n + 48)), n + 50, "train" if n < 62 else "test")
        for n in range(90)
    ]


def test_standardizer_uses_population_stddev_and_maps_constants_to_zero(spark):
    df = make_daily_df(spark, [1, 2, 3, 50]).selectExpr("*", "0.1D AS flat")
    earliest_days_scaler, last_day = Standardizer.fit_on_earliest_days(
        df, ["x", "flat"], share=0.8
    )
    assert last_day == date(2012, 1, 5)
    for scaler in (
        earliest_days_scaler,
        Standardizer.fit(df.where("x < 50"), ["x", "flat"]),
    ):
        z_scores = collect_sorted_rows(
            df.where("x = 3"), scaler.score("x"), scaler.score("flat")
        )
        assert z_scores == [(pytest.approx(math.sqrt(1.5)), 0.0)]


def test_r2_handles_single_sample_and_constant_targets(spark):
    rows = [("one", 1, 2), ("hit", 3, 3), ("hit", 3, 3), ("miss", 3, 3), ("miss", 3, 5)]
    df = create_literal_df(spark, {"key": "string", "y": "double", "p": "double"}, rows)
    metrics = collect_sorted_rows(
        compute_regression_metrics(df, "y", "p", ["key"]), "key", "mse", "r2"
    )
    assert metrics == [("hit", 0, 1), ("miss", 2, 0), ("one", 1, None)]


def test_group_fits_match_numpy_and_handle_degenerate_features(spark):
    base = pd.DataFrame(
        np.random.default_rng(0).normal(size=(40, 4)), columns=list("abcy")
    )
    groups = {
        "plain": base,
        "flat": base.assign(b=0.1),
        "tied": base.assign(b=3 * base.a + 1),
    }
    df = spark.createDataFrame(
        pd.concat(group.assign(key=key) for key, group in groups.items())
    )
    fits = {
        row[0]: row[2:]
        for row in collect_sorted_rows(
            fit_least_squares_per_group(df, "abc", "y", ["key"])
        )
    }
    for key, reference in (("plain", base), ("flat", base.assign(b=0.0))):
        design = np.column_stack([np.ones(40), reference[list("abc")]])
        weights = np.linalg.lstsq(design, base.y)[0]
        assert fits[key] == pytest.approx([*weights, np.std(base.y - design @ weights)])
    assert fits["tied"] == (None,) * 5


def test_assert_unique_days_raises_on_duplicates(spark):
    df = make_daily_df(spark, [1, 2])
    with pytest.raises(Exception, match="A day is repeated in this table"):
        assert_unique_days(df.union(df), "this table").count()


def test_strict_input_checks_report_failed_check_names(spark, rough_dir, empty_dir):
    with pytest.raises(
        CheckFailedError, match="days_parsed.*household_count.*raw_join_rows"
    ):
        input_checks(spark, rough_dir, strict=True)
    assert input_checks(spark, empty_dir, strict=True).count() == 6
