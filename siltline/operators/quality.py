"""Data contracts, quarantine and named constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline.functions.columns import any_of, concat_matching_names
from siltline.operators.joins import join_skewed
from siltline.sources.snapshot_table import CONSTRAINTS, Change, SnapshotTable
from siltline.sources.workspace import materialize

BROKEN_RULES, REASON, QUARANTINED_AT = QUARANTINE_COLUMNS = (
    "broken_rules",
    "_quarantine_reason",
    "_quarantined_at",
)


@dataclass(frozen=True)
class Constraint:
    """A named CHECK constraint. As in standard SQL, a row violates it only if the predicate is false, not null."""

    name: str
    predicate: str

    def holds(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(True))


def split_by_contract(
    df: DataFrame, violations: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid and rejected rows, adding ``broken_rules`` to the rejected rows.

    ``violations`` maps each rule name to its violation condition; a null result is not a violation. The two
    outputs are disjoint and together contain every input row.
    """
    has_violation = any_of(violations.values())
    valid_df = df.filter(~F.coalesce(has_violation, F.lit(False)))
    return valid_df, df.filter(has_violation).withColumn(
        BROKEN_RULES, concat_matching_names(violations)
    )


def add_quarantine_metadata(
    rejected_df: DataFrame, clock: datetime, reason: str | None = None
) -> DataFrame:
    """Add a quarantine timestamp and reason to rejected rows. The reason defaults to the violated rules."""
    reason_expr = F.col(BROKEN_RULES) if reason is None else F.lit(reason)
    return rejected_df.withColumns({REASON: reason_expr, QUARANTINED_AT: F.lit(clock)})


def get_constraints(table: SnapshotTable) -> list[Constraint]:
    """Return the constraints stored in the table properties."""
    return [
        Constraint(*entry) for entry in table.properties.get(CONSTRAINTS, {}).items()
    ]


def add_constraint(
    table: SnapshotTable, constraint: Constraint, clock: datetime | None = None
) -> int:
    """Add a constraint to the table if all existing rows satisfy it, and return the number of violating rows.

    Once it is added, a write with a violating row fails without committing. Re-adding the same constraint is a no-op.
    """
    existing_constraints = table.properties.get(CONSTRAINTS, {})
    if constraint.name in existing_constraints:
        if existing_constraints[constraint.name] != constraint.predicate:
            raise ValueError(
                f"constraint {constraint.name} is already defined as {existing_constraints[constraint.name]}"
            )
        return 0
    violation_count = table.read().filter(~constraint.holds()).count()
    if not violation_count:
        new_entry = {constraint.name: constraint.predicate}
        table.record(
            Change(
                "ADD CONSTRAINT",
                clock,
                new_entry,
                {CONSTRAINTS: {**existing_constraints, **new_entry}},
            )
        )
    return violation_count


def violated_constraints(table: SnapshotTable) -> Column:
    """Return a column listing the table constraints that each row violates, or null if it violates none."""
    names = concat_matching_names(
        {constraint.name: ~constraint.holds() for constraint in get_constraints(table)}
    )
    return F.nullif(names, F.lit(""))


def append_atomic_groups(
    table: SnapshotTable, df: DataFrame, group_col: str, id_col: str, error_expr: Column
) -> DataFrame:
    """Append multiple groups of rows in one job, accepting or rejecting each group atomically.

    ``group_col`` identifies a row's group, and ``error_expr`` is the row's validation error, or null if it is valid.
    Return one row per group with ``row_count``, ``faulty_rows``, ``first_faulty_id``, that row's error as
    ``refusal``, ``accepted``, and ``stored_rows``, the group's row count in the table after the append.
    """
    df = df.withColumn("_fault", error_expr)
    invalid_row_id = F.when(F.isnotnull("_fault"), F.col(id_col))
    validation_df = materialize(
        df.groupBy(group_col).agg(
            F.count("*").alias("row_count"),
            F.count("_fault").alias("faulty_rows"),
            F.min(invalid_row_id).alias("first_faulty_id"),
            F.min_by("_fault", invalid_row_id).alias("refusal"),
            (F.count("_fault") == 0).alias("accepted"),
        )
    )
    valid_df = df.filter(F.isnull("_fault")).select(*table.version().schema.names)
    table.append(
        join_skewed(
            valid_df,
            validation_df.filter("NOT accepted").select(group_col),
            [group_col],
            "left_anti",
        )
    )
    stored_counts_df = (
        table.read().groupBy(group_col).agg(F.count("*").alias("stored_rows"))
    )
    return validation_df.join(stored_counts_df, group_col, "left").fillna(
        0, ["stored_rows"]
    )
