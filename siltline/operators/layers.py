"""Keyed merge-on-read tables whose write cost is proportional to the size of the change.

New and changed rows are appended as a plain folder (a layer) without rewriting existing files. Reads merge each key's
rows across layers. Compaction rewrites all layers as one once the delta layers exceed a fraction of the base (first)
layer, which keeps amortised write amplification low.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siltline.operators.joins import join_skewed, split_affected
from siltline.operators.layout import (
    CLUSTERING,
    TARGET_FILE_BYTES,
    Footprint,
    write_clustered,
)
from siltline.sources.filesystem import Location
from siltline.sources.records import from_records
from siltline.sources.schema_log import conform_to_schema
from siltline.sources.snapshot_table import Change, SnapshotTable

COMPACTION_RATIO_THRESHOLD = 0.5
COMPACTION_LAYER_THRESHOLD = 64

Combine = Callable[[DataFrame], DataFrame]


class LayeredTable:
    """A merge-on-read table with one layer per :class:`SnapshotTable` folder.

    ``combine`` reduces each key's rows to its state. It must be associative: combining some layers first must not
    change the result. If ``cluster_by`` is set, compaction also clusters the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: Combine,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.combine = combine
        self.layers = SnapshotTable(spark, path)
        self._keys, self._cluster_by = keys, cluster_by

    @property
    def last_batch(self) -> int:
        return self.layers.last_batch

    def has_layers(self) -> bool:
        return self.layers.exists() and bool(self.layers.version().folders)

    def create_if_absent(
        self, schema: StructType, clock: datetime | None = None
    ) -> None:
        self.layers.create_if_absent(schema, clock)

    def add(self, df: DataFrame, commit: Change) -> None:
        """Append pre-combined rows as a new layer, creating the table if it does not exist."""
        self.create_if_absent(df.schema, commit.clock)
        self.layers.append(df, commit)

    def flatten_with(self, df: DataFrame, growth_ratio: float, commit: Change) -> bool:
        """Compact the table and the uncombined ``df`` into one layer, if appending ``df`` would trigger compaction.

        ``growth_ratio`` estimates the new layer's size relative to the table. Returns whether ``df`` was written.
        """
        if not growth_ratio or not self.has_layers():
            return False
        version, (base_bytes, *delta_bytes) = self.layers.version(), self._layer_bytes()
        estimated_bytes = int((base_bytes + sum(delta_bytes)) * (1 + growth_ratio))
        if estimated_bytes - base_bytes <= COMPACTION_RATIO_THRESHOLD * base_bytes:
            return False
        base = self._read(version.folders[:1])
        deltas = self._read(version.folders[1:]).unionByName(
            conform_to_schema(df, version.schema)
        )
        affected, _ = split_affected(base, deltas, self._keys)
        # If the keys would be broadcast, the rows are written as a layer first, giving distinct keys and a known size.
        if affected is not base:
            return False
        self._rewrite(
            self.combine(affected.unionByName(deltas)),
            estimated_bytes,
            TARGET_FILE_BYTES,
            commit,
        )
        return True

    def read(self, *columns: str) -> DataFrame:
        """Read the merged table, optionally selecting only ``columns``, which must be sufficient for ``combine``.

        While the delta layers are small, unaffected base rows are read without a shuffle.
        """
        folders = self.layers.version().folders
        base = self._read(folders[:1]).select(*columns or ["*"])
        if len(folders) <= 1:
            return base
        deltas = self._read(folders[1:]).select(*columns or ["*"])
        affected, unaffected = split_affected(base, deltas, self._keys)
        return self.combine(affected.unionByName(deltas)).unionByName(unaffected)

    def read_matching(self, lookup_keys: DataFrame) -> DataFrame:
        """Read the merged rows matching ``lookup_keys``, whose columns are some or all of the key columns."""
        return self.combine(
            join_skewed(
                self.layers.read(), lookup_keys, lookup_keys.columns, "left_semi"
            )
        )

    def read_layers_since(self, batch_id: int) -> DataFrame:
        """Read the uncombined rows of the layers written after ``batch_id`` was applied."""
        previous_folders = set(self.layers.version_after(batch_id).folders)
        return self._read(
            [
                folder
                for folder in self.layers.version().folders
                if folder not in previous_folders
            ]
        )

    def flatten(
        self,
        clock: datetime | None = None,
        ratio: float = COMPACTION_RATIO_THRESHOLD,
        target_file_bytes: int = TARGET_FILE_BYTES,
    ) -> bool:
        """Compact the table into one layer if the deltas exceed ``ratio`` of the base size or reach the layer limit."""
        if not self.has_layers():
            return False
        base_bytes, *delta_bytes = self._layer_bytes()
        needs_clustering = self._cluster_by and CLUSTERING not in self.layers.properties
        if not (
            needs_clustering
            or sum(delta_bytes) > ratio * base_bytes
            or len(delta_bytes) >= COMPACTION_LAYER_THRESHOLD
        ):
            return False
        commit = Change(
            "FLATTEN",
            clock,
            {"layers": 1 + len(delta_bytes), "target_file_bytes": target_file_bytes},
        )
        self._rewrite(
            self.read(), base_bytes + sum(delta_bytes), target_file_bytes, commit
        )
        return True

    def _rewrite(
        self, df: DataFrame, total_bytes: int, target_file_bytes: int, commit: Change
    ) -> None:
        if self._cluster_by:
            file_count = Footprint(bytes=total_bytes).files_needed(target_file_bytes)
            write_clustered(self.layers, df, self._cluster_by, file_count, commit)
        else:
            self.layers.overwrite(df, commit)

    def _layer_bytes(self) -> list[int]:
        return [
            Location(self.spark, f"{self.path}/{folder}").total_bytes()
            for folder in self.layers.version().folders
        ]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        schema = self.layers.version().schema
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else from_records(self.spark, [], schema)
        )
