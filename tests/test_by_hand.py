"""Test jobs against hand-calculated results on small synthetic tables.

    day (2013)        31 Jan   1 Feb   2 Feb   3 Feb   4 Feb
    a, Affluent Std      2       4       6     3 + 5    100
    b, Adversity ToU     0       0       0
    demand               1       2       3       8      100
    temperature_high    10     4 and 6   0

Two more readings have a null day: 7 kWh for the unregistered household ``x``, and one
whose household ID and measures are also null.
"""

from __future__ import annotations

import math
from datetime import date, datetime, time, timedelta
from statistics import pstdev, stdev

import pytest
from pytest import approx

from gridtally.domain import DEMAND_COLUMN
from gridtally.operators.activity import describe_households
from gridtally.plans import (
    demand,
    households,
    loading,
    preparation,
    profiles,
    quality,
    readings,
)
from gridtally.plans import weather as weather_jobs
from gridtally.sources.deliveries import EXPECTED_HEADERS
from gridtally.sources.outputs import Outputs
from gridtally.streaming.demand import stream_reading_files
from tests.support import collect_sorted_rows
from tests.tables import make_reading, write_tables

DAYS = [date(2013, 1, 31) + timedelta(n) for n in range(60)]


@pytest.fixture(scope="module")
def tiny(tmp_path_factory) -> str:
    def make_weather_row(day_index: int, hour: int, temperature_high: float) -> dict:
        peak_time = datetime.combine(DAYS[day_index], time(hour))
        return {"temperature_max_time": peak_time, "temperature_high": temperature_high}

    usage_rows = [
        ("a", 0, 2),
        ("a", 1, 4),
        ("a", 2, 6),
        ("a", 3, 3),
        ("a", 3, 5),
        ("a", 4, 100),
    ]
    usage_rows += [("b", day, 0) for day in range(3)]
    household_rows = [
        ("a", "Affluent", "Std"),
        ("b", "Adversity", "ToU"),
        ("c", "Affluent", None),
    ]
    household_rows += [("d", "affluent", None), ("e", None, None)]
    delivery_csv = (
        "day,LCLid,energy_sum\n2013-02-01,a,1\n\n2013-02-30,a,1\n2013-02-01,a,1,9\n"
    )
    tables = {
        "daily_readings": [
            make_reading(lclid, DAYS[day], float(kwh)) for lclid, day, kwh in usage_rows
        ]
        + [make_reading("x", None, 7.0), make_reading(None, None, None)],
        "households": [
            dict(zip(("lclid", "acorn_grouped", "stdortou"), row))
            for row in household_rows
        ],
        "weather_daily": [
            make_weather_row(*row)
            for row in ((0, 23, 10), (1, 0, 4), (1, 9, 6), (2, 9, 0))
        ],
        "holidays": [
            {"bank_holiday": DAYS[day], "holiday_type": name}
            for day, name in ((0, "Feast"), (0, "Fair"), (1, None))
        ],
        "reading_files": [
            {
                "file_id": i,
                "file_name": "f",
                "received_at": datetime(2013, 3, 1),
                "content": text,
            }
            for i, text in enumerate([delivery_csv, None])
        ],
    }
    return write_tables(tmp_path_factory.mktemp("tiny"), tables)


def test_demand_summary(spark, tiny):
    assert collect_sorted_rows(profiles.demand_summary(spark, tiny)) == [
        (
            DEMAND_COLUMN,
            5,
            approx(22.8),
            approx(stdev([1, 2, 3, 8, 100])),
            1,
            2,
            3,
            8,
            100,
        ),
        (
            "num_active_households",
            5,
            approx(1.6),
            approx(math.sqrt(0.3)),
            1,
            1,
            2,
            2,
            2,
        ),
        ("total_kwh_per_day", 5, 24, approx(stdev([2, 4, 6, 8, 100])), 2, 4, 6, 8, 100),
    ]


def test_demand_box_stats(spark, tiny):
    assert collect_sorted_rows(profiles.demand_box_stats(spark, tiny)) == [
        (5, 2, 3, 8, 1, 8, 1, [DAYS[4]])
    ]


def test_household_group_counts(spark, tiny):
    assert collect_sorted_rows(profiles.household_group_counts(spark, tiny)) == [
        ("Adversity", 1, 0.25, True),
        ("Affluent", 2, 0.5, True),
        ("affluent", 1, 0.25, False),
    ]


def test_tariff_profile(spark, tiny):
    assert collect_sorted_rows(profiles.tariff_profile(spark, tiny)) == [
        ("Std", 5, 24, 4, 6, 8, 2, 8, 1),
        ("ToU", 3, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_holiday_profile(spark, tiny):
    assert collect_sorted_rows(profiles.holiday_profile(spark, tiny)) == [
        (False, 4, 28.25, 2.75, 5.5, 31, 2, 8, 1),
        (True, 2, 1, 1, 1, 1, 1, 1, 0),
    ]


def test_weather_daily_mean(spark, tiny):
    means_df = weather_jobs.weather_daily_mean(spark, tiny)
    assert collect_sorted_rows(
        means_df, "day", "observations", "temperature_high", "humidity"
    ) == [
        (DAYS[0], 1, 10, None),
        (DAYS[1], 2, 5, None),
        (DAYS[2], 1, 0, None),
    ]


def test_demand_with_weather(spark, tiny):
    rows = collect_sorted_rows(
        weather_jobs.demand_with_weather(spark, tiny),
        "day",
        DEMAND_COLUMN,
        "temperature_high",
    )
    assert rows == list(zip(DAYS, [1, 2, 3, 8, 100], [10, 5, 0, None, None]))


def test_weather_missing_shares(spark, tiny):
    shares_df = weather_jobs.weather_missing_shares(spark, tiny)
    rows = collect_sorted_rows(
        shares_df, "place", "column_name", "null_days", "null_share"
    )
    assert rows[0] == (1, "apparent_temperature_high", 5, 1)
    assert rows[9] == (10, "wind_speed", 5, 1)
    assert rows[10:] == [(11, "temperature_high", 2, 0.4), (12, DEMAND_COLUMN, 0, 0)]


def test_weather_correlation(spark, tiny):
    ranking_df = weather_jobs.weather_correlation(spark, tiny)
    assert collect_sorted_rows(ranking_df, "place", "measure", "days", "correlation")[
        :3
    ] == [
        (1, DEMAND_COLUMN, 5, approx(1)),
        (2, "temperature_high", 3, approx(-1)),
        (3, "apparent_temperature_high", 0, None),
    ]


def test_temperature_by_group(spark, tiny):
    rows = collect_sorted_rows(weather_jobs.temperature_by_group(spark, tiny))
    assert len(rows) == 18
    assert [row for row in rows if row[3:] != (0, None)] == [
        ("Adversity", "Cold", 2, 1, 0),
        ("Adversity", "Very Cold", 1, 2, 0),
        ("Affluent", "Cold", 2, 1, 2),
        ("Affluent", "Very Cold", 1, 2, 5),
    ]


def test_group_temperature_slopes_and_stored_points(spark, tiny, tmp_path):
    assert collect_sorted_rows(
        weather_jobs.group_temperature_slopes(spark, tiny, tmp_path)
    ) == [
        ("Adversity", 3, 0, 0, None),
        ("Affluent", 3, approx(-0.4), approx(6), approx(-1)),
    ]
    points = collect_sorted_rows(
        Outputs(spark, tmp_path).table("group_temperature_points").read()
    )
    assert points[3:] == list(zip(["Affluent"] * 3, DAYS, [10, 5, 0], [2, 4, 6]))


def test_reading_outliers(spark, tiny):
    upper_fence = 5.75 + 1.5 * (5.75 - 3.25)
    expected = [("a", DAYS[4], "Affluent", 100, "high", upper_fence)]
    assert collect_sorted_rows(readings.reading_outliers(spark, tiny)) == expected


def test_household_summary(spark, tiny):
    stddev = approx(stdev([2, 3, 4, 5, 6, 100]))
    assert collect_sorted_rows(households.household_summary(spark, tiny)) == [
        ("a", 5, DAYS[0], DAYS[4], 6, 20, stddev, 2, 3.25, 4.5, 5.75, 100),
        ("b", 3, DAYS[0], DAYS[2], 3, 0, 0, 0, 0, 0, 0, 0),
        ("x", 0, None, None, 1, 7, None, 7, 7, 7, 7, 7),
    ]


def test_stddev_across_months_is_numerically_stable_for_large_readings(spark):
    days = [DAYS[0] + timedelta(30 * month) for month in range(12)]
    values = [1e9 + step for step in range(13)]
    rows = [("a", day, kwh) for day, kwh in zip([*days, None], values)]
    rows += [("a", date(2012, 1, 1), None), ("b", DAYS[0], None)]
    readings_df = spark.createDataFrame(
        rows, "lclid string, day date, energy_sum double"
    )
    stddev = approx(stdev(values))
    assert collect_sorted_rows(describe_households(readings_df)) == [
        (
            "a",
            13,
            date(2012, 1, 1),
            days[-1],
            13,
            values[6],
            stddev,
            values[0],
            values[-1],
        ),
        ("b", 1, DAYS[0], DAYS[0], 0, None, None, None, None),
    ]


def test_household_ramp_up(spark, tiny):
    assert collect_sorted_rows(households.household_ramp_up(spark, tiny)) == [
        (date(2013, 1, 1), 2, 2, 0, 2),
        (date(2013, 2, 1), 2, 0, 2, 2),
    ]


def test_input_profile(spark, tiny):
    profile = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(quality.input_profile(spark, tiny))
    }
    assert len(profile) == 9 + 3 + 14 + 2
    assert profile["daily_readings", "day"] == (11, 2, 2 / 11, 5)
    assert profile["households", "acorn_grouped"] == (5, 1, 0.2, 3)
    assert profile["weather_daily", "humidity"] == (4, 4, 1, 0)
    assert profile["holidays", "holiday_type"] == (3, 1, 1 / 3, 2)


def test_duplicate_key_report(spark, tiny):
    assert collect_sorted_rows(quality.duplicate_key_report(spark, tiny)) == [
        ("daily_readings", 9, 8, 1, 1, 2),
        ("holidays", 3, 2, 1, 1, 2),
        ("households", 5, 5, 0, 0, 1),
        ("weather_daily", 4, 3, 1, 1, 2),
    ]


def test_household_coverage(spark, tiny):
    without_readings = [(lclid, "silent", 0, None, None) for lclid in "cde"]
    unregistered = ("x", "unregistered", 1, None, None)
    assert collect_sorted_rows(quality.household_coverage(spark, tiny)) == [
        *without_readings,
        unregistered,
    ]


def test_reading_file_audit_and_streamed_rejects(spark, tiny, tmp_path):
    assert collect_sorted_rows(loading.reading_file_audit(spark, tiny)) == [
        (0, 3, 1, 1, 1, 1, list(EXPECTED_HEADERS[3:])),
        (1, 0, 0, 0, 0, 0, list(EXPECTED_HEADERS)),
    ]
    assert collect_sorted_rows(stream_reading_files(spark, tiny, tmp_path)) == [
        (DAYS[1], 1, 1, 1, 1)
    ]
    assert collect_sorted_rows(
        Outputs(spark, tmp_path).table("streamed_rejects").read()
    ) == [
        (0, "f", 2, "2013-02-30,a,1", "bad_day"),
        (0, "f", 3, "2013-02-01,a,1,9", "too_wide"),
    ]


def test_reading_standard_scaling_and_stored_statistics(spark, tiny, tmp_path):
    train_kwh = [0, 0, 0, 2, 3, 4, 5, 6]
    scaled_df = preparation.reading_standard_scaling(spark, tiny, tmp_path)
    assert collect_sorted_rows(scaled_df, "z_sum", "split") == [
        (
            approx((kwh - 2.5) / pstdev(train_kwh)),
            "train" if kwh in train_kwh else "test",
        )
        for kwh in [*train_kwh, 100]
    ]
    stored_stats = Outputs(spark, tmp_path).documents("energy_scaling").latest()
    assert stored_stats["means"]["energy_sum"] == approx(2.5)
    assert stored_stats["deviations"]["energy_min"] == approx(pstdev(train_kwh) / 2)


def test_household_minmax_scaling_and_stored_ranges(spark, tiny, tmp_path):
    scaled_df = preparation.household_minmax_scaling(spark, tiny, tmp_path)
    assert [row[-1] for row in collect_sorted_rows(scaled_df)] == approx(
        [0, 2 / 98, 4 / 98, 2 / 98, 1, 0, 0, 0]
    )
    ranges_df = Outputs(spark, tmp_path).table("household_ranges").read()
    assert collect_sorted_rows(ranges_df) == [("a", 2, 100), ("b", 0, 0)]


def test_group_horizon_windows_and_trends_for_linear_series(spark, tmp_path):
    reading_rows = [
        make_reading("a", day, float(kwh)) for kwh, day in enumerate(DAYS[:55])
    ]
    household_rows = [{"lclid": "a", "acorn_grouped": "Affluent", "stdortou": "Std"}]
    input_dir = write_tables(
        tmp_path / "in", {"daily_readings": reading_rows, "households": household_rows}
    )
    scaled = [kwh / 54 for kwh in range(55)]
    assert collect_sorted_rows(preparation.group_horizon_windows(spark, input_dir)) == [
        ("Affluent", i, DAYS[i + 50], approx(scaled[i : i + 48]), scaled[i + 50], split)
        for i, split in enumerate(["train", "train", "test", "test"])
    ]
    demand.segment_trends(spark, input_dir, tmp_path)
    trends = collect_sorted_rows(
        Outputs(spark, tmp_path).table("group_trends").read(), "day", "Affluent"
    )
    assert trends == [
        (day, n - 14.5 if n >= 29 else None) for n, day in enumerate(DAYS[:55])
    ]
