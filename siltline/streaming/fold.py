"""Incrementally update tables from a stream, one micro-batch at a time.

A watermark bounds Spark's state by dropping late rows. When arbitrarily late data must be included, the state is
stored in the result table instead. A batch either rewrites only the affected partitions, which suits date-partitioned
tables, or appends a layer. The batch ID is recorded in the same commit, so replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame

from siltline.operators.joins import split_affected
from siltline.operators.layers import Combine, LayeredTable
from siltline.sources.snapshot_table import LAST_BATCH, Change, SnapshotTable
from siltline.sources.workspace import materialize


def make_batch_commit_info(batch_id: int) -> Change:
    """Build the commit metadata for a micro-batch write."""
    return Change(
        "STREAMING UPDATE",
        parameters={"batch_id": batch_id},
        properties={LAST_BATCH: batch_id},
    )


def append_batch_layer(
    table: LayeredTable, batch_df: DataFrame, batch_id: int, growth_ratio: float = 0.0
) -> None:
    """Pre-aggregate a batch and append it as a layer, unless it has already been applied.

    ``growth_ratio`` is the batch's size relative to all earlier batches combined, if known. A batch large enough to
    trigger immediate compaction is instead merged with the existing rows in a single write.
    """
    commit = make_batch_commit_info(batch_id)
    if batch_id > table.last_batch and not table.flatten_with(
        batch_df, growth_ratio, commit
    ):
        table.add(table.combine(batch_df), commit)


def merge_batch(
    table: SnapshotTable,
    batch_df: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    combine: Combine,
    **properties: Any,
) -> None:
    """Merge a batch's rows, which have the table's columns, into a table that is partitioned by its keys.

    ``combine`` reduces such rows to one per value of ``keys``, and must give the same answer in any grouping and order.
    The ``properties`` are recorded with the batch.
    """
    if batch_id <= table.last_batch:
        return
    commit = make_batch_commit_info(batch_id).keeping(**properties)
    if not table.version().folders:
        table.append(table.gathered(combine(batch_df)), commit)
        return
    updates_df = materialize(combine(batch_df))
    affected_partitions = table.partitions_of(updates_df.select(*keys))
    affected_df, unaffected_df = split_affected(
        table.read(partitions=affected_partitions), updates_df, keys
    )
    merged_df = table.gathered(combine(affected_df.unionByName(updates_df)))
    table.replace_partitions(
        affected_partitions, merged_df.unionByName(unaffected_df), commit
    )


def insert_new_keys(
    table: SnapshotTable, batch_df: DataFrame, batch_id: int, keys: Sequence[str]
) -> None:
    """Append the rows of an already deduplicated batch whose keys are not in the table. No files are rewritten."""
    if batch_id <= table.last_batch:
        return
    if table.version().folders:
        batch_df = materialize(batch_df)
        batch_df = batch_df.join(
            table.read(partitions=table.partitions_of(batch_df)),
            list(keys),
            "left_anti",
        )
    table.append(table.gathered(batch_df), make_batch_commit_info(batch_id))


def refresh_changed_partitions(
    table: SnapshotTable,
    source: SnapshotTable,
    batch_id: int,
    compute: Callable[[Collection[str]], DataFrame],
) -> None:
    """Recompute the partitions of a derived table that changed in its source. Both must have the same partitioning."""
    if table.partition_by is None or table.partition_by != source.partition_by:
        raise ValueError(f"{table.path} and {source.path} are not partitioned alike")
    if batch_id <= table.last_batch:
        return
    partitions = source.partitions_since(table.last_batch)
    table.replace_partitions(
        partitions,
        table.gathered(compute(partitions)),
        make_batch_commit_info(batch_id),
    )
