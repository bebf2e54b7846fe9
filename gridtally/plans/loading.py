"""Ingestion jobs for CSV exports, deliveries, corrections, incremental loads and run metrics."""

from __future__ import annotations

import uuid
from datetime import date
from functools import partial
from itertools import count, filterfalse

from pyspark.sql import DataFrame, SparkSession

from gridtally.concurrency import run_concurrently_or_raise
from gridtally.functions.expressions import is_in, literal, aliased_exprs
from gridtally.models.metrics_log import LOG_KEYS, MetricsLog
from gridtally.operators.activity import (
    ACTIVITY_SCHEMA,
    TOTALS_SCHEMA,
    compute_daily_totals,
    merge_activity,
    summarize_activity,
)
from gridtally.operators.demand import DEMAND_COLUMNS, filter_valid_days, with_demand
from gridtally.operators.enrich import IS_COMPLETE
from gridtally.operators.merges import (
    get_latest_per_key,
    merge_latest_versions,
    union_with_tag,
)
from gridtally.sources.deliveries import (
    EXPECTED_HEADERS,
    READING_COLUMNS,
    DeliveryStore,
    get_accepted_lines,
    parse_deliveries,
)
from gridtally.sources.inputs import Inputs
from gridtally.sources.outputs import MONTH_PARTITIONS, Outputs
from gridtally.sources.schemas import (
    DELIVERIES,
    EXPORT_TABLES,
    MODEL_RUNS,
    READINGS,
    TableSpec,
)
from gridtally.sources.scratch import materialize
from gridtally.sources.tables import PartitionSpec

_DATE_COLUMNS = ("day", "temperature_max_time", "bank_holiday")

_SOURCE_FILE_SCHEMA = {"file_id": "bigint", "file_received_at": "timestamp_ntz"}
_MERGED_SCHEMA = {
    **{name: READINGS.schema[name] for name in READING_COLUMNS},
    **_SOURCE_FILE_SCHEMA,
}


def load_source_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Load the four CSV files of a metering export into typed tables and summarise each table.

    Columns are matched by header, in any order. Unparseable dates and timestamps become null, or
    fail the load if ``strict`` is set. The output directory can be used as input for the analyses.
    """
    inputs = Inputs(spark, input_dir, strict, multiline)
    outputs = Outputs(spark, output_dir)

    def load_table(spec: TableSpec) -> DataFrame:
        return _describe_table(outputs.table(spec.name).replace(inputs.table(spec)))

    load_tasks = {spec.name: partial(load_table, spec) for spec in EXPORT_TABLES}
    return union_with_tag(run_concurrently_or_raise(spark, load_tasks), "table_name")


def _describe_table(df: DataFrame) -> DataFrame:
    columns = df.columns

    def find_first_column(*candidates: str) -> str:
        return next((name for name in candidates if name in columns), "NULL")

    day_expr = f"CAST({find_first_column(*_DATE_COLUMNS)} AS DATE)"
    return df.agg(
        *aliased_exprs(
            row_count="count(*)",
            column_count=str(len(columns)),
            null_cells=" + ".join(f"count_if({column} IS NULL)" for column in columns),
            first_day=f"min({day_expr})",
            last_day=f"max({day_expr})",
            distinct_ids=(
                "count(DISTINCT lclid)" if "lclid" in columns else "bigint(NULL)"
            ),
            total_kwh=f"sum(double({find_first_column('energy_sum')}))",
        )
    )


def ingest_reading_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered CSV files with any column layout into ``delivered_readings``.

    Lines with too many fields or no valid date go to ``delivered_rejects`` with the reject reason.
    Files that an earlier run loaded into the same output directory are skipped.
    """
    store = DeliveryStore(Outputs(spark, output_dir), "delivered")
    store.load(Inputs(spark, input_dir).table(DELIVERIES), load=uuid.uuid4().hex)
    return store.readings.read()


def reading_file_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each delivered file's missing columns and line counts by validation status."""
    lines = parse_deliveries(Inputs(spark, input_dir).table(DELIVERIES))
    status_counts = {
        x: f"count_if(verdict = '{x}')" for x in ("too_wide", "bad_day", "accepted")
    }
    incomplete_count = f"count_if(verdict = 'accepted' AND NOT ({IS_COMPLETE}))"
    missing_columns = (
        f"filter({literal(EXPECTED_HEADERS)}, (name, index) -> positions[index] = 0)"
    )
    return (
        lines.groupBy("file_id", "positions")
        .agg(
            *aliased_exprs(
                data_lines="count(line)", **status_counts, incomplete=incomplete_count
            )
        )
        .selectExpr("*", f"{missing_columns} AS missing_columns")
        .drop("positions")
    )


def merge_reading_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered corrections and late readings into ``merged_readings`` by household and day.

    The table is initialised from the readings. For each key, rows from the most recently received
    file replace all existing rows. The source file is stored with each row, so the merge is
    idempotent and independent of delivery order. Later runs overwrite only the affected monthly
    partitions.
    """
    inputs = Inputs(spark, input_dir)
    lines = parse_deliveries(inputs.table(DELIVERIES))
    accepted = materialize(get_accepted_lines(lines, "received_at AS file_received_at"))
    updates = accepted.filter("lclid IS NOT NULL")
    table = Outputs(spark, output_dir).monthly("merged_readings", _MERGED_SCHEMA)
    if table.exists():
        existing = table.read_parts_of(updates)
    else:
        null_file_columns = (
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in _SOURCE_FILE_SCHEMA.items()
        )
        existing = inputs.readings.selectExpr(*READING_COLUMNS, *null_file_columns)
    version_columns = ["file_received_at", "file_id"]
    merged = merge_latest_versions(
        existing, updates, ["lclid", "day"], version_columns, MONTH_PARTITIONS
    )
    return table.replace_parts(merged).drop("file_received_at")


def daily_demand_incremental(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge the readings into a daily demand table, one load per arrival quarter.

    A load upserts only the days it has rows for, including late-arriving rows. Completed loads are
    checkpointed in ``finished_loads`` with their row count and checksum. Unchanged loads are
    skipped, so a restart resumes from the first pending load. A quarter that has since grown, such
    as the current one, is reloaded, so the table always matches a full recompute.
    """
    outputs = Outputs(spark, output_dir)
    schema = {"day": "date", **TOTALS_SCHEMA, "loads": "bigint", "last_load": "date"}
    totals_table = outputs.keyed("loaded_demand", ["day"], schema)
    activity_table = outputs.parted(
        "quarterly_activity",
        PartitionSpec("load", "quarter"),
        {"quarter": "date", **ACTIVITY_SCHEMA},
    )
    checkpoints = outputs.documents("finished_loads")
    completed_loads = checkpoints.latest() if checkpoints.exists() else {}

    readings = filter_valid_days(Inputs(spark, input_dir).readings).selectExpr(
        "*", "trunc(CAST(received_at AS DATE), 'quarter') AS quarter"
    )
    fingerprint_expr = "array(count(*), sum(hash(lclid, day, energy_sum) & 65535))"
    fingerprints = dict(
        readings.groupBy("quarter")
        .agg(*aliased_exprs(stamp=fingerprint_expr))
        .collect()
    )
    if pending_quarters := sorted(
        q for q in fingerprints if completed_loads.get(str(q)) != fingerprints[q]
    ):
        # Aggregate the readings of all pending loads in a single pass.
        pending_readings = readings.filter(is_in("quarter", pending_quarters))
        activity = activity_table.replace_parts(
            summarize_activity(pending_readings, ["quarter"])
        )
        updates = materialize(_recompute_daily_totals(activity, pending_quarters))
    for quarter in pending_quarters:
        load_ids = (
            f"{quarter:%Y%m%d}" + (f"_{attempt}" if attempt else "")
            for attempt in count()
        )
        quarter_updates = updates.filter(
            f"array_contains(quarters, {literal(quarter)})"
        )
        totals_table.upsert(
            quarter_updates.drop("quarters"),
            next(filterfalse(totals_table.has, load_ids)),
        )
        completed_loads[str(quarter)] = fingerprints[quarter]
        checkpoints.add(completed_loads)
    return with_demand(totals_table.read()).selectExpr(
        "day", *DEMAND_COLUMNS, "int(loads) AS loads", "last_load"
    )


def _recompute_daily_totals(activity: DataFrame, quarters: list[date]) -> DataFrame:
    """Recompute daily totals across all loads for the blocks affected by ``quarters``.

    Each row also lists the quarters that contributed to it.
    """
    quarter_activity = activity.filter(
        f"lclid IS NULL AND {is_in('quarter', quarters)}"
    )
    blocks = [
        row.block for row in quarter_activity.select("block").distinct().collect()
    ]
    affected = activity.filter(is_in("block", blocks))
    loads_by_day = compute_daily_totals(
        affected.filter("lclid IS NULL"), ["quarter"]
    ).groupBy("day")
    lineage_exprs = aliased_exprs(
        loads="count(*)", last_load="max(quarter)", quarters="collect_list(quarter)"
    )
    return compute_daily_totals(merge_activity(affected)).join(
        loads_by_day.agg(*lineage_exprs), "day"
    )


def metrics_log_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert training run metrics into the metrics log and return the log.

    For each model and schema version, the latest run replaces the existing rows.
    """
    inputs = Inputs(spark, input_dir)
    latest_runs = get_latest_per_key(
        inputs.table(MODEL_RUNS), LOG_KEYS, order=["logged_at", "run_id"]
    )
    return MetricsLog(Outputs(spark, output_dir), start_from=inputs).upsert(latest_runs)
