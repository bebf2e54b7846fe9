"""Tests for reading CSV exports and delivery files. All malformed input is synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime
from pathlib import Path

import pytest

from gridtally.plans import features, features_sql
from gridtally.plans.loading import load_source_folder
from gridtally.sources.deliveries import (
    get_accepted_lines,
    parse_deliveries,
    get_rejected_lines,
)
from gridtally.sources.inputs import Inputs
from gridtally.sources.schemas import DELIVERIES, EXPORT_TABLES, to_ddl
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tests.tables import rough_tables, write_tables


def write_export(export_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the four CSV files with reversed column order and one extra column."""
    export_dir.mkdir()
    for spec in EXPORT_TABLES:
        columns = [
            column for column in reversed(spec.schema) if column != "received_at"
        ]
        with open(
            export_dir / spec.export_name, "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.writer(file)
            writer.writerow(
                ["unused", *(spec.headers.get(column, column) for column in columns)]
            )
            writer.writerows(["x", *map(row.get, columns)] for row in tables[spec.name])
    return str(export_dir)


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    """The same rows as CSV and Parquet, excluding empty IDs, which CSV can't distinguish from null."""
    readings = [row for row in rough_tables()["daily_readings"] if row["lclid"] != ""]
    tables = {**rough_tables(), "daily_readings": readings}
    base_dir = tmp_path_factory.mktemp("export")
    return write_export(base_dir / "csv", tables), write_tables(
        base_dir / "parquet", tables
    )


def test_loading_export_preserves_all_values(spark, export, tmp_path):
    csv_dir, parquet_dir = export
    table_stats = {
        row.table_name: row
        for row in load_source_folder(spark, csv_dir, tmp_path).collect()
    }
    for spec in EXPORT_TABLES:
        expected = Inputs(spark, parquet_dir).table(spec).drop("received_at").toArrow()
        assert_same_rows(Inputs(spark, tmp_path).table(spec), expected)
        null_count = sum(column.null_count for column in expected.columns)
        assert table_stats[spec.name][1:4] == (*expected.shape, null_count)
    assert table_stats["households"][4:] == (None, None, 11, None)
    assert table_stats["daily_readings"][4:6] == (date(2012, 10, 1), date(2014, 3, 2))


def test_csv_and_parquet_inputs_give_same_result(spark, export):
    csv_dir, parquet_dir = export
    expected = run_sql(features_sql.DAILY_FEATURES, parquet_dir)
    assert_same_rows(features.daily_features(spark, csv_dir), expected)


def test_invalid_dates_become_null_or_fail_job(spark, tmp_path):
    valid_row = rough_tables()["daily_readings"][0] | {"day": "2013-05-06"}
    tables = {
        **rough_tables(),
        "daily_readings": [valid_row, valid_row | {"day": "2013-02-30"}],
    }
    csv_dir = write_export(tmp_path / "csv", tables)
    assert collect_sorted_rows(Inputs(spark, csv_dir).readings, "day") == [
        (date(2013, 5, 6),),
        (None,),
    ]
    with pytest.raises(Exception, match="Unreadable day in daily_readings: 2013-02-30"):
        features.daily_features(spark, csv_dir)


def test_strict_mode_validates_unselected_timestamp_columns(spark, tmp_path):
    invalid_row = rough_tables()["weather_daily"][0] | {"temperature_min_time": "dawn"}
    csv_dir = write_export(
        tmp_path / "csv", {**rough_tables(), "weather_daily": [invalid_row]}
    )
    with pytest.raises(Exception, match="Unreadable temperature_min_time"):
        Inputs(spark, csv_dir, strict=True).weather.select("humidity").collect()


def test_errors_name_missing_tables_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="households"):
        Inputs(spark, tmp_path).table(EXPORT_TABLES[1])
    (tmp_path / "households.csv").write_text("LCLid,stdorToU\na,Std\n")
    with pytest.raises(ValueError, match="Acorn_grouped"):
        Inputs(spark, tmp_path).table(EXPORT_TABLES[1])


def test_byte_order_mark_is_stripped_from_header(spark, tmp_path):
    (tmp_path / "households.csv").write_text(
        "LCLid,Acorn_grouped,stdorToU\r\na,,\r\n", "utf-8-sig"
    )
    (tmp_path / "holidays.csv").write_text(
        "Bank holidays,Type\r\n2013-01-01,x\r\n", "utf-8-sig"
    )
    assert collect_sorted_rows(Inputs(spark, tmp_path).households) == [
        ("a", None, None)
    ]
    assert collect_sorted_rows(Inputs(spark, tmp_path).holidays) == [
        (date(2013, 1, 1), "x")
    ]


def test_mismatched_headers_across_files_raise(spark, tmp_path):
    table_dir = tmp_path / "households.csv"
    table_dir.mkdir()
    (table_dir / "1.csv").write_text("LCLid,Acorn_grouped,stdorToU\na,Affluent,Std\n")
    (table_dir / "2.csv").write_text("LCLid,stdorToU,Acorn_grouped\nb,Std,Affluent\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        Inputs(spark, tmp_path).households.collect()


def make_parsed_deliveries(spark, *csv_texts):
    rows = [
        (file_id, "f.csv", datetime(2014, 1, 1), text)
        for file_id, text in enumerate(csv_texts)
    ]
    return parse_deliveries(spark.createDataFrame(rows, to_ddl(DELIVERIES.schema)))


def test_delivery_parser_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    csv_texts = []
    expected = []
    for file_id in range(40):
        columns = rng.sample(["LCLid", "day", "energy_sum", "note, quoted"], 4)
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            columns,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        )
        writer.writeheader()
        for _ in range(25):
            lclid, note = (
                "".join(rng.choices('a,"é\\ #', k=rng.randrange(6))) for _ in "12"
            )
            day = date(2013, 1, rng.randint(1, 31))
            kwh = rng.uniform(-1, 1) ** 21
            writer.writerow(
                {"LCLid": lclid, "day": day, "energy_sum": kwh, "note, quoted": note}
            )
            expected.append((file_id, lclid or None, day, kwh))
        csv_texts.append(buffer.getvalue())
    accepted_df = get_accepted_lines(make_parsed_deliveries(spark, *csv_texts))
    actual = collect_sorted_rows(accepted_df, "file_id", "lclid", "day", "energy_sum")
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_long_quoted_fields_are_not_truncated(spark):
    lclid = 'a,"' * 50_000
    escaped = lclid.replace('"', '""')
    parsed_df = make_parsed_deliveries(spark, f'LCLid,day\n"{escaped}",2013-01-01')
    assert collect_sorted_rows(get_accepted_lines(parsed_df), "lclid") == [(lclid,)]


def test_rejected_lines_include_raw_text_and_reason(spark):
    parsed_df = make_parsed_deliveries(
        spark, "LCLid,day\na,2013-01-01\nb,2013-02-29\nc,never,3\nd"
    )
    assert collect_sorted_rows(
        get_rejected_lines(parsed_df), "line_no", "line", "reason"
    ) == [
        (2, "b,2013-02-29", "bad_day"),
        (3, "c,never,3", "too_wide"),
        (4, "d", "bad_day"),
    ]
