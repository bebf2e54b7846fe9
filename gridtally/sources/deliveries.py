"""Parse and load CSV deliveries of readings. Each row holds one file with its own column layout."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from gridtally.concurrency import run_concurrently_or_raise
from gridtally.domain import ENERGY_MEASURES
from gridtally.functions.csv_text import (
    finite_or_null,
    parse_day,
    parse_number,
    split_fields,
    split_lines,
    unquote,
)
from gridtally.functions.expressions import literal
from gridtally.sources.outputs import Outputs
from gridtally.sources.schemas import READINGS
from gridtally.sources.scratch import materialize

READING_COLUMNS = ("lclid", "day", *ENERGY_MEASURES)
EXPECTED_HEADERS = tuple(
    READINGS.headers.get(column, column) for column in READING_COLUMNS
)

ACCEPTED_SCHEMA = {
    "file_id": "bigint",
    **{name: READINGS.schema[name] for name in READING_COLUMNS},
}
REJECTED_SCHEMA = {
    "file_id": "bigint",
    "file_name": "string",
    "line_no": "int",
    "line": "string",
    "reason": "string",
}


def parse_deliveries(files: DataFrame) -> DataFrame:
    """Parse each file into one row per data line, with typed values and a ``verdict``.

    The verdict is ``too_wide`` if the line has more fields than its header, ``bad_day`` if its
    date is missing or invalid, and ``accepted`` otherwise. A file without data lines produces one
    row with a null verdict. ``positions`` holds the 1-based header index of each expected column,
    or 0 if the column is missing. Parsing requires no shuffle.
    """
    metadata_columns = ("file_id", "file_name", "received_at")
    header = f"transform({split_fields('first_line')}, name -> {unquote('name')})"
    positions = f"transform({literal(EXPECTED_HEADERS)}, name -> int(array_position(header, name)))"
    lines_df = (
        files.selectExpr(*metadata_columns, f"{split_lines('content')} AS lines")
        .selectExpr("*", "coalesce(get(lines, 0), '') AS first_line")
        .selectExpr("*", f"{header} AS header")
        .selectExpr("*", "size(header) AS width", f"{positions} AS positions")
        .selectExpr(
            "*", "posexplode_outer(slice(lines, 2, size(lines))) AS (line_index, line)"
        )
        # Wrap the split in a generator so it runs once and isn't inlined into downstream filters.
        .selectExpr("*", f"explode(array({split_fields('line')})) AS fields")
    )
    field_exprs = {
        column: f"get(fields, positions[{index}] - 1)"
        for index, column in enumerate(READING_COLUMNS)
    }
    typed_df = lines_df.selectExpr(
        "*",
        f"{unquote(field_exprs['lclid'])} AS lclid",
        f"{parse_day(field_exprs['day'])} AS day",
        *(
            f"{parse_number(field_exprs[measure])} AS {measure}"
            for measure in ENERGY_MEASURES
        ),
    )
    return typed_df.selectExpr(
        *metadata_columns,
        "positions",
        "line_index + 1 AS line_no",
        "line",
        "nullif(lclid, '') AS lclid",
        "day",
        *(f"{finite_or_null(measure)} AS {measure}" for measure in ENERGY_MEASURES),
        """CASE WHEN line IS NULL THEN NULL
                WHEN size(fields) > width THEN 'too_wide'
                WHEN day IS NULL THEN 'bad_day'
                ELSE 'accepted' END AS verdict""",
    )


def get_accepted_lines(lines_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the accepted lines as typed readings with their source file ID."""
    return lines_df.filter("verdict = 'accepted'").selectExpr(
        *ACCEPTED_SCHEMA, *extra_columns
    )


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their source file, raw text and rejection reason."""
    rejected_df = lines_df.filter("verdict <> 'accepted'").withColumnRenamed(
        "verdict", "reason"
    )
    return rejected_df.selectExpr(*REJECTED_SCHEMA)


class DeliveryStore:
    """Loads each file exactly once into the ``<name>_readings`` and ``<name>_rejects`` tables.

    ``<name>_files`` records the file IDs assigned to each load. It is written first, so the next
    load can detect and complete an interrupted one.
    """

    def __init__(self, outputs: Outputs, name: str) -> None:
        self.readings = outputs.table(f"{name}_readings", ACCEPTED_SCHEMA)
        self.rejects = outputs.table(f"{name}_rejects", REJECTED_SCHEMA)
        self._taken = outputs.table(f"{name}_files", {"file_id": "bigint"})

    def load(self, files: DataFrame, load: str) -> DataFrame:
        """Parse new files once, append their lines, and return the readings for this load."""
        if (last_load := self._taken.last_load()) and not self._is_stored(last_load):
            if (
                not self._taken.read_load(last_load)
                .join(files, "file_id", "left_anti")
                .isEmpty()
            ):
                raise FileNotFoundError(
                    f"The unfinished load {last_load} needs files that are gone"
                )
            self._store(files, last_load)
        if not self._taken.has(load):
            if self._taken.needs_compaction():
                self._taken.replace(self._taken.read())
            new_ids = files.select("file_id").join(
                self._taken.read(), "file_id", "left_anti"
            )
            self._taken.append(new_ids, load)
            self._store(files, load)
        return self.readings.read_load(load)

    def _is_stored(self, load: str) -> bool:
        return self.readings.has(load) and self.rejects.has(load)

    def _store(self, files: DataFrame, load: str) -> None:
        parsed_df = parse_deliveries(
            files.join(self._taken.read_load(load), "file_id", "left_semi")
        )
        line_expr = "IF(verdict = 'accepted', NULL, line) AS line"
        lines_df = materialize(
            parsed_df.selectExpr(
                *ACCEPTED_SCHEMA, "file_name", "line_no", line_expr, "verdict"
            )
        )
        writes = {
            "readings": partial(
                self.readings.append, get_accepted_lines(lines_df), load
            ),
            "rejects": partial(self.rejects.append, get_rejected_lines(lines_df), load),
        }
        run_concurrently_or_raise(files.sparkSession, writes)
