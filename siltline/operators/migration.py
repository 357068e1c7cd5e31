"""Column renames and drops that are safe to repeat."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from siltline.sources.snapshot_table import Change, SnapshotTable


@dataclass(frozen=True)
class Migration:
    """Renames from old to new column names, and columns to drop."""

    renames: Mapping[str, str] = field(default_factory=dict)
    drops: Sequence[str] = ()

    def apply(self, rows: DataFrame) -> DataFrame:
        """Rename where the old name exists and the new one does not, and drop what is present."""
        return rows.withColumnsRenamed(self._due(rows.columns)).drop(*self.drops)

    def follow(self, source: DataFrame, target_columns: Collection[str]) -> DataFrame:
        """Give a source the names that its target uses, whether or not the target has been migrated yet."""
        due = self._due(source.columns)
        return source.withColumnsRenamed(
            {old: new for old, new in due.items() if new in target_columns}
        )

    def is_due(self, columns: Collection[str]) -> bool:
        """Whether a table with these columns would change."""
        return bool(self._due(columns)) or any(name in columns for name in self.drops)

    def _due(self, present: Collection[str]) -> dict[str, str]:
        return {
            old: new
            for old, new in self.renames.items()
            if old in present and new not in present
        }


def migrate(
    table: SnapshotTable, migration: Migration, clock: datetime | None = None
) -> bool:
    """Publish the migrated table as a new version. Returns False, having written nothing, if nothing was due."""
    if not migration.is_due(table.version().schema.names):
        return False
    parameters = {"renames": dict(migration.renames), "drops": list(migration.drops)}
    table.overwrite(migration.apply(table.read()), Change("MIGRATE", clock, parameters))
    return True
