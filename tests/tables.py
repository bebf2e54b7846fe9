"""Small synthetic input tables that cover edge cases and malformed rows."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gridtally.domain import ENERGY_MEASURES, WEATHER_MEASURES
from gridtally.sources import schemas

_SPECS = {
    spec.name: spec
    for spec in (
        *schemas.EXPORT_TABLES,
        schemas.DELIVERIES,
        schemas.MODEL_RUNS,
        schemas.PRIOR_METRICS,
    )
}
_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Every fourth day for more than a year, then daily until after the cutoff.
DAYS = [date(2012, 10, 1) + timedelta(n) for n in [*range(0, 460, 4), *range(460, 518)]]

HOUSEHOLDS = [
    ("hot", "Adversity", "Std"),
    ("poor", "Adversity", "ToU"),
    ("middle", "Comfortable", "Std"),
    ("constant", "Comfortable", "ToU"),
    ("rich", "Affluent", "Std"),
    ("gappy", "Affluent", "ToU"),
    ("misspelt", "affluent", "TOU"),
    ("no tariff", "Affluent", None),
    ("no group", None, " Std"),
    ("unclassified", "ACORN-U", "Std"),
    ("silent", "ACORN-", "ToU"),
]

DELIVERY_TEXTS = [
    None,
    "",
    "\r\n\n",
    "LCLid,day,energy_sum\n",
    "\nLCLid,day,energy_sum\r\nrich,2014-02-01,1.5\r\n\r\nrich,2014-02-01,1.5\r\n"
    "new,2014-02-01\r\n",
    'energy_sum,note,"day",LCLid\n 2.5 ,"a, ""b""",2014-02-01 23:59:59,rich\n1e1,,2014-02-02,"x,y"',
    "LCLid,day,energy_sum\nrich,2014-02-30,1\nrich,2014-2-3,1\nrich,2014-02-03 24:00:00,1\n"
    "rich,,1\nrich,2014-02-03,1,2\nrich,never,1,\n rich ,2014-02-03,7.250 kWh\n,2014-02-03,NaN\n"
    '"",2014-02-04,1e999\npoor,2014-02-04,1d\npoor,2014-02-05,-.5\npoor,2014-02-06,+3.\n',
    "lclid,Day\nrich,2014-02-05\n",
    f"LCLid,day,{','.join(ENERGY_MEASURES)}\n"
    "hot,2014-02-01,1,2,3,4,5,6\npoor,2014-02-05,1,2,3,4,5,",
]


def make_reading(
    lclid: str | None, day: date | None, kwh: float | None, delay: int = 1
) -> dict:
    """Build a reading row with all energy measures derived from ``kwh``."""
    measures = {name: kwh and kwh / 2**n for n, name in enumerate(ENERGY_MEASURES)}
    received_at = datetime.combine((day or DAYS[0]) + timedelta(delay), time(0, 30))
    return {"lclid": lclid, "day": day, **measures, "received_at": received_at}


def _readings(rng: random.Random) -> list[dict]:
    def sample_kwh(day: date, base_kwh: float) -> float:
        seasonality = math.cos(2 * math.pi * day.timetuple().tm_yday / 365)
        return round(base_kwh * (1 + 0.3 * seasonality + 0.2 * rng.random()) * 8) / 8

    baselines = {
        "poor": 6,
        "middle": 9,
        "rich": 14,
        "misspelt": 8,
        "no tariff": 7,
        "no group": 5,
    }
    baselines |= {"unclassified": 11, "stranger": 4, "": 3}
    rows = []
    for day in DAYS[:40] + DAYS[41:]:
        rows += [
            make_reading(lclid, day, sample_kwh(day, kwh))
            for lclid, kwh in baselines.items()
        ]
        rows += [
            make_reading("hot", day, sample_kwh(day, 1), rng.choice([1, 1, 2, 120]))
            for _ in range(6)
        ]
        rows.append(make_reading("constant", day, 2.5))
        if rng.random() < 0.9:
            rows.append(make_reading("gappy", day, sample_kwh(day, 12)))
    for row in rng.sample(rows, 40):
        row[rng.choice(["lclid", "day", *ENERGY_MEASURES])] = None
    for row in rng.sample(rows, 20):
        row[rng.choice(ENERGY_MEASURES)] = math.nan
    rows += rng.sample(rows, 30)
    rows += [make_reading("short", day, 1.0 + n) for n, day in enumerate(DAYS[-30:-5])]
    rows += [
        make_reading(None, DAYS[40], 5.0),
        make_reading("rich", DAYS[3], 400.0),
        make_reading("poor", DAYS[5], -90.0),
        make_reading("poor", DAYS[6], -0.0),
        make_reading("poor", DAYS[7], 0.0),
        make_reading("RICH", DAYS[8], 1.0),
        make_reading("rich ", DAYS[8], None),
        make_reading("dateless", None, 2.0),
    ]
    rng.shuffle(rows)
    return rows


def _make_weather_rows(rng: random.Random) -> list[dict]:
    rows = []
    for day in DAYS:
        noon = datetime.combine(day, time(12))
        base_temperature = 12 - round(
            9 * math.cos(2 * math.pi * day.timetuple().tm_yday / 365)
        )
        measures = {
            name: base_temperature + rng.randrange(-8, 8) / 2
            for name in WEATHER_MEASURES
        }
        times = {"temperature_max_time": noon, "temperature_min_time": noon}
        rows.append(
            {**times, **measures, "visibility": 10.0, "summary": 'Fog, then "sun"'}
        )
    for row in rng.sample(rows, 4):
        row["temperature_max_time"] += timedelta(hours=12)
    for row, high in zip(rng.sample(rows, 6), [-20.0, 5.0, 40.0, 41.5, None, math.nan]):
        row["temperature_high"] = high
    for row in rng.sample(rows, 8):
        row[rng.choice(["temperature_max_time", "humidity", "cloud_cover"])] = None
    return rows + rng.sample(rows, 3)


def _as_dicts(table_name: str, rows: Sequence[tuple]) -> list[dict]:
    return [dict(zip(_SPECS[table_name].schema, row, strict=True)) for row in rows]


@cache
def rough_tables() -> dict[str, list[dict]]:
    """Return the rows of all seven input tables, keyed by table name.

    The data is skewed: one household accounts for over a third of the readings.
    """
    rng = random.Random(7)
    early = datetime(2014, 3, 1)
    late = datetime(2014, 3, 2)
    holidays = [(day, "Feast") for day in DAYS[::15]]
    holidays += [
        (DAYS[15], ' Fête, "observed" '),
        (DAYS[30], "Feast"),
        (DAYS[31], None),
    ]
    rows_by_table = {
        "households": HOUSEHOLDS,
        "holidays": [*holidays, (None, "Undated")],
        "reading_files": [
            (file_id, "same name.csv", late if file_id in (4, 6) else early, content)
            for file_id, content in enumerate([*DELIVERY_TEXTS, DELIVERY_TEXTS[5]])
        ],
        "model_runs": [
            (3, early, "Ridge", "1.1", 1.0, 1.0, 1.0, 1.0),
            (1, late, "Ridge", "1.1", 2.0, 2.0, 2.0, 2.0),
            (2, late, "Ridge", "1.1", 0.03125, 0.09375, None, -0.123456),
            (2, late, "Ridge", "1.1", 0.03125, 0.09375, None, -0.123456),
            (4, early, ' Ridge, "wide"\nsecond line ', "", 1.0, math.nan, 1.0, 1.0),
        ],
        "prior_metrics": [
            ("Ridge", "1.1", 9.0, 9.0, 9.0, 9.0),
            ("Ridge", "1.1", 8.0, 8.0, 8.0, 8.0),
            ("Ridge", "1.10", 7.0, 7.0, 7.0, None),
            ("Ridge", "1.10", 7.0, 7.0, 7.0, None),
            ("Ridge", "1.0", 6.0, 6.0, 6.0, 6.0),
            (None, "1.1", 5.123456, 5.0, 5.0, 5.0),
            (None, None, None, None, None, None),
        ],
    }
    tables = {name: _as_dicts(name, rows) for name, rows in rows_by_table.items()}
    return {
        "daily_readings": _readings(rng),
        "weather_daily": _make_weather_rows(rng),
        **tables,
    }


def write_tables(
    input_dir: Path, tables: Mapping[str, Sequence[dict]], part: int = 0
) -> str:
    """Write one Parquet part file per table and return the input directory."""
    for name, rows in tables.items():
        schema = pa.schema(
            {col: _ARROW_TYPES[dtype] for col, dtype in _SPECS[name].schema.items()}
        )
        table_dir = input_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), table_dir / f"part-{part}.parquet"
        )
    return str(input_dir)
