"""Data contract enforcement on bronze: quarantine, repair, schema migration and the magnitude constraint."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from siltline.functions.columns import first_matching_name
from siltline.functions.text import plain_decimal
from siltline.functions.times import clock_or_now
from siltline.operators.migration import migrate
from siltline.operators.quality import (
    QUARANTINE_COLUMNS,
    add_constraint,
    append_atomic_groups,
    add_quarantine_metadata,
    split_by_contract,
    violated_constraints,
)
from siltline.operators.rescue import RESCUED_DATA
from siltline.operators.upsert import upsert_into
from siltline.plans.quakes.events import (
    EVENT_KEY,
    MAGNITUDE_RANGE,
    MIGRATED_FIELDS,
    QUERY_CLOCK,
    RISK_SCORE,
    SENSOR_DATA,
    SEQUENCE_COLUMNS,
    SILVER_MIGRATION,
    contract_violations,
    staged_events,
)
from siltline.plans.quakes.silver import SILVER_COLUMNS, copy_current_state
from siltline.sources.datasets import load
from siltline.sources.json_text import make_mapped_field, with_json_fields
from siltline.sources.snapshot_table import Change, SnapshotTable
from siltline.sources.workspace import materialize, make_scratch_path

log = logging.getLogger(__name__)

# The reason that downstream consumers expect on every quarantined row.
QUARANTINE_REASON = (
    "Contract Violation: Type corruption or unapproved schema attributes detected"
)

_REPAIRABLE_COLUMNS = ("magnitude", "depth_km")


def quarantine_violations(
    bronze: DataFrame, quarantine: SnapshotTable, clock: datetime | None = None
) -> DataFrame:
    """Overwrite the quarantine table with the rows that violate the contract, and return the valid rows.

    The table is overwritten even if there are no violations.
    """
    clock = clock_or_now(clock)
    valid, rejected = split_by_contract(bronze, contract_violations())
    quarantine.overwrite(
        add_quarantine_metadata(rejected, clock, QUARANTINE_REASON),
        Change("QUARANTINE", clock),
    )
    return valid


def run_governed_merge(
    bronze: DataFrame,
    current: SnapshotTable,
    quarantine: SnapshotTable,
    clock: datetime | None = None,
) -> int:
    """Quarantine violations, migrate the current-state table, upsert the valid rows, and validate the constraint.

    Existing rows are migrated as part of the merge, so the table is written once. Schema evolution adds only
    approved columns. Returns the number of rows that violate the magnitude constraint, which is added only if
    there are none.
    """
    clock = clock_or_now(clock)
    valid = quarantine_violations(bronze, quarantine, clock)
    staged = SILVER_MIGRATION.apply(staged_events(valid, SILVER_COLUMNS)).withColumn(
        "_updated_at", F.lit(clock)
    )
    upsert_into(
        current,
        staged,
        EVENT_KEY,
        SEQUENCE_COLUMNS,
        Change("MERGE", clock),
        evolve=True,
        migration=SILVER_MIGRATION,
    )
    violation_count = add_constraint(current, MAGNITUDE_RANGE, clock)
    if violation_count:
        log.warning(
            "%s is not recorded: %d rows of %s fail it",
            MAGNITUDE_RANGE.name,
            violation_count,
            current.path,
        )
    return violation_count


def replay_quarantine(
    quarantined: DataFrame,
    repaired_table: SnapshotTable,
    remaining_table: SnapshotTable,
) -> DataFrame:
    """Repair quarantined rows whose only violation is a quoted magnitude or depth, and keep the rest quarantined.

    Repaired rows are written to ``repaired_table`` with the bronze schema, ready for the next merge. The rest are
    written unchanged to ``remaining_table``. Returns each distinct row with its ``outcome`` and any repaired values.
    """
    text_schema = StructType(
        [
            make_mapped_field(f"{name}_text", StringType(), name)
            for name in _REPAIRABLE_COLUMNS
        ]
    )
    parsed = with_json_fields(
        quarantined.distinct(), RESCUED_DATA, text_schema
    ).withColumns(
        {f"{name}_value": plain_decimal(f"{name}_text") for name in _REPAIRABLE_COLUMNS}
    )
    parsed_fields = F.array(
        *(F.when(F.isnotnull(f"{name}_value"), name) for name in _REPAIRABLE_COLUMNS)
    )
    rescued_fields = F.json_object_keys(RESCUED_DATA)
    all_parsed = (F.size(rescued_fields) > 0) & (
        F.size(F.array_except(rescued_fields, parsed_fields)) == 0
    )
    outcome = first_matching_name(
        {
            "unapproved": F.isnotnull(SENSOR_DATA),
            "unrepairable": F.isnull("event_id")
            | ~F.coalesce(all_parsed, F.lit(False)),
            "out_of_range": ~F.coalesce("magnitude_value", "magnitude").between(0, 10),
            "repaired": F.lit(True),
        }
    )
    classified = materialize(parsed.withColumn("outcome", outcome))
    use_parsed_value = F.col("outcome").isin("repaired", "out_of_range")
    repairs = {
        name: F.coalesce(F.when(use_parsed_value, F.col(f"{name}_value")), name)
        for name in _REPAIRABLE_COLUMNS
    }
    with_repairs = classified.withColumns(repairs)
    repaired = with_repairs.filter("outcome = 'repaired'").withColumn(
        RESCUED_DATA, F.lit(None).cast("string")
    )
    repaired_table.overwrite(
        repaired.select(quarantined.columns).drop(*QUARANTINE_COLUMNS)
    )
    remaining_table.overwrite(
        classified.filter("outcome != 'repaired'").select(quarantined.columns)
    )
    return with_repairs.select(*quarantined.columns, "outcome")


def append_with_magnitude_constraint(
    bronze: DataFrame, table: SnapshotTable
) -> DataFrame:
    """Append each source file atomically, enforcing the magnitude constraint.

    A file with any violating row is rejected in full and reported with the name of the constraint.
    """
    table.create_if_absent(bronze.schema)
    if violation_count := add_constraint(table, MAGNITUDE_RANGE):
        raise ValueError(
            f"{violation_count} rows of {table.path} already violate {MAGNITUDE_RANGE.name}"
        )
    return append_atomic_groups(
        table, bronze, "_source_file", "arrival_id", violated_constraints(table)
    )


def quakes_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined bronze rows with their violated rules, quarantine reason and timestamp."""
    quarantine = SnapshotTable(spark, make_scratch_path(spark, "quarantine"))
    quarantine_violations(
        load(spark, data_dir, "quake_bronze"), quarantine, QUERY_CLOCK
    )
    output_columns = [
        "arrival_id",
        "event_id",
        "magnitude",
        SENSOR_DATA,
        RESCUED_DATA,
        "_source_file",
    ]
    return quarantine.read().select(*output_columns, *QUARANTINE_COLUMNS)


def quakes_governed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the migrated current-state table after a governed merge, flagging rows that satisfy the constraint."""
    current = copy_current_state(spark, data_dir)
    quarantine = SnapshotTable(spark, make_scratch_path(spark, "quarantine"))
    run_governed_merge(
        load(spark, data_dir, "quake_bronze"), current, quarantine, QUERY_CLOCK
    )
    return current.read().select(
        *MIGRATED_FIELDS,
        RISK_SCORE,
        "_updated_at",
        MAGNITUDE_RANGE.holds().alias("in_range"),
    )


def quakes_quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replay outcome of each quarantined row after parsing its quoted numbers."""
    root = make_scratch_path(spark, "quarantine")
    _, quarantined = split_by_contract(
        load(spark, data_dir, "quake_bronze"), contract_violations()
    )
    repaired_table = SnapshotTable(spark, f"{root}/repaired")
    remaining_table = SnapshotTable(spark, f"{root}/remaining")
    outcomes = replay_quarantine(quarantined, repaired_table, remaining_table)
    return outcomes.select("arrival_id", "event_id", "outcome", *_REPAIRABLE_COLUMNS)


def quakes_constrained_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each bronze source file is accepted by a table with the magnitude constraint."""
    table = SnapshotTable(spark, make_scratch_path(spark, "quakes"))
    return append_with_magnitude_constraint(
        load(spark, data_dir, "quake_bronze"), table
    ).selectExpr(
        "_source_file",
        "row_count",
        "faulty_rows AS violating_rows",
        "first_faulty_id AS first_violation",
        "accepted",
        "stored_rows",
    )


def quakes_migrate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current-state table after migrating it twice; the second migration is a no-op."""
    current = copy_current_state(spark, data_dir)
    for _ in range(2):
        migrate(current, SILVER_MIGRATION, QUERY_CLOCK)
    return current.read()
