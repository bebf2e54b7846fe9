"""Check the error bounds of jobs that have no reference query against brute-force results."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest

from gridtally.plans import demand, demand_sql, features_sql, readings, readings_sql
from gridtally.plans.common_sql import IS_NAMED_HOLIDAY, SEASON_CODE, WITH_COMMON
from gridtally.plans.households import household_linear_fits
from gridtally.plans.preparation import reading_random_split
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tests.tables import make_reading, write_tables


@pytest.fixture(params=["rough_dir", "sample_dir"])
def input_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_quantile(values, estimate, quantile):
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_household_counts_are_within_tolerance_and_totals_are_exact(
    spark, input_dir
):
    exact = (
        run_sql(demand_sql.DAILY_DEMAND, input_dir)
        .to_pandas()
        .set_index("day")
        .sort_index()
    )
    actual = (
        demand.daily_demand_approx(spark, input_dir)
        .toPandas()
        .set_index("day")
        .sort_index()
    )
    exact_counts = exact.num_active_households
    approx_counts = actual.approx_households
    np.testing.assert_allclose(actual.total_kwh_per_day, exact.total_kwh_per_day)
    assert (
        (approx_counts - exact_counts).abs() <= np.maximum(2, 0.05 * exact_counts)
    ).all()
    assert (approx_counts == 0).equals(exact_counts == 0)
    expected_demand = exact.total_kwh_per_day / approx_counts.mask(exact_counts == 0)
    np.testing.assert_allclose(actual.approx_demand, expected_demand)


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark, tmp_path):
    rows = [make_reading(f"meter {n}", date(2013, 1, 1), 1.0) for n in range(40_000)]
    estimates = []
    for name, input_rows in (("once", rows), ("twice", rows[::-1] + rows)):
        input_dir = write_tables(tmp_path / name, {"daily_readings": input_rows})
        estimates += collect_sorted_rows(
            demand.daily_demand_approx(spark, input_dir), "approx_households"
        )
    assert estimates[0] == estimates[1] == (pytest.approx(40_000, rel=0.05),)


def test_approx_quartiles_are_within_rank_error(spark, input_dir):
    enriched = run_sql(features_sql.ENRICHED_READINGS, input_dir).to_pandas()
    summaries = readings.reading_quartiles_approx(spark, input_dir).collect()
    assert len(summaries) == 6 * enriched.season.nunique()
    for row in summaries:
        values = enriched.loc[enriched.season == row.season, row.measure]
        assert (row.readings, row.minimum, row.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, quantile in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert_near_quantile(values, estimate, quantile)


def test_approx_tier_thresholds_are_within_rank_error_and_counts_are_exact(
    spark, input_dir
):
    tiered_readings = run_sql(readings_sql.READING_TIERS, input_dir).to_pandas()
    groups = tiered_readings.groupby(["acorn_grouped", "season"]).energy_sum
    thresholds = readings.tier_thresholds_approx(spark, input_dir).collect()
    assert len(thresholds) == groups.ngroups
    for row in thresholds:
        values = groups.get_group((row.acorn_grouped, row.season))
        assert_near_quantile(values, row.low_cut, 1 / 3)
        assert_near_quantile(values, row.high_cut, 2 / 3)
        assert row.low_count == (values <= row.low_cut).sum()
        assert row.high_count == (values > row.high_cut).sum()
        assert (
            row.low_count + row.normal_count + row.high_count
            == row.readings
            == len(values)
        )


def test_random_split_preserves_rows_and_is_balanced_across_households(
    spark, input_dir
):
    split_table = reading_random_split(spark, input_dir).toArrow()
    expected_sql = (
        f"{WITH_COMMON} SELECT lclid, day, energy_sum, received_at FROM readings"
    )
    assert_same_rows(
        split_table.drop_columns("split"), run_sql(expected_sql, input_dir)
    )
    rows = split_table.to_pandas()
    is_test = rows.split == "test"
    assert is_test.sum() == math.ceil(len(rows) / 5)
    test_shares = (
        is_test.groupby(rows.lclid).agg(["mean", "size"]).query("size >= 500")["mean"]
    )
    assert len(test_shares) and test_shares.between(0.1, 0.3).all()


def test_household_linear_fits_match_numpy_least_squares(spark, input_dir):
    samples = run_sql(
        f"""{WITH_COMMON}
        SELECT lclid, kwh, ({IS_NAMED_HOLIDAY})::INT, temperature_high, {SEASON_CODE}
        FROM series JOIN mean_weather USING (day) WHERE temperature_high IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY lclid) >= 30""",
        input_dir,
    ).to_pandas()
    fits = {
        row.lclid: row[1:] for row in household_linear_fits(spark, input_dir).collect()
    }
    assert set(fits) == set(samples.lclid)
    for lclid, group in samples.groupby("lclid"):
        features = group.iloc[:, 2:].to_numpy(float)
        design = np.column_stack(
            [np.ones(len(group)), features * (np.ptp(features, axis=0) > 0)]
        )
        weights = np.linalg.lstsq(design, group.kwh)[0]
        expected = (len(group), *weights, np.std(group.kwh - design @ weights))
        assert fits[lclid] == pytest.approx(expected, abs=1e-8)
