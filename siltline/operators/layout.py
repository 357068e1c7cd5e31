"""Table file layout: file statistics, compaction, clustering and data skipping."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltline.functions.columns import quoted, row_salt
from siltline.functions.times import clock_or_now
from siltline.operators.ordered import with_bucket_index, with_running_sum
from siltline.session import run_concurrently
from siltline.sources.batch_table import BatchFolder, BatchTable
from siltline.sources.filesystem import Location, write_once
from siltline.sources.landing import decode_path
from siltline.sources.records import from_records
from siltline.sources.snapshot_table import PARTITION, Change, SnapshotTable, Version

TARGET_FILE_BYTES = 128 * 1024 * 1024
CLUSTERING = "clustering"
# Maximum number of explicit file paths per read. Larger reads rely on Parquet statistics for data skipping.
MOST_NAMED_FILES = 10_000
_SAMPLES_PER_STRIPE = 200


@dataclass(frozen=True)
class Footprint:
    """The number of data files and their total size."""

    files: int = 0
    bytes: int = 0

    @classmethod
    def total(cls, stats: Iterable[Footprint]) -> Footprint:
        return cls(*map(sum, zip(*((item.files, item.bytes) for item in stats))))

    def files_needed(self, target_file_bytes: int) -> int:
        return max(1, math.ceil(self.bytes / target_file_bytes))


@dataclass(frozen=True)
class PrunedRead:
    """The result of a range read, with file counts before and after pruning."""

    rows: DataFrame
    files_read: int
    files_total: int


def list_files(table: SnapshotTable | BatchTable, folders: Sequence[str]) -> DataFrame:
    """List the ``file_path``, ``folder``, ``file_bytes`` and ``modified_at`` of the data files in ``folders``.

    Only storage metadata is read; no files are opened.
    """
    if folders:
        paths = [f"{table.path}/{folder}" for folder in folders]
        listing = table.spark.read.format("binaryFile").load(
            paths, recursiveFileLookup=True
        )
    else:
        listing = from_records(
            table.spark, [], "path string, length bigint, modificationTime timestamp"
        )
    return listing.select(
        F.col("path").alias("file_path"),
        F.regexp_extract("path", rf"([^/]+(?:/{PARTITION}=[^/]*)?)/[^/]+\z", 1).alias(
            "folder"
        ),
        F.col("length").alias("file_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def get_partition_file_stats(table: SnapshotTable) -> dict[str, Footprint]:
    """Return file statistics per partition. An unpartitioned table has one entry, keyed by the empty string."""
    partition = F.regexp_extract("folder", f"/{PARTITION}=(.*)", 1)
    stats = (
        list_files(table, table.version().folders)
        .groupBy(partition)
        .agg(F.count("*"), F.sum("file_bytes"))
    )
    return {
        name: Footprint(file_count, total_bytes)
        for name, file_count, total_bytes in stats.collect()
    }


def get_batch_file_stats(table: BatchTable) -> dict[BatchFolder, Footprint]:
    """Return file statistics for each active folder, in order."""
    folders = table.folders()
    listing = list_files(table, [folder.name for folder in folders])
    stats = listing.groupBy("folder").agg(F.count("*"), F.sum("file_bytes"))
    stats_by_name = {
        name: Footprint(file_count, total_bytes)
        for name, file_count, total_bytes in stats.collect()
    }
    return {folder: stats_by_name.get(folder.name, Footprint()) for folder in folders}


def get_table_file_stats(table: SnapshotTable | BatchTable) -> Footprint:
    """Return file statistics for the whole table."""
    return Footprint.total(
        (
            get_batch_file_stats(table)
            if isinstance(table, BatchTable)
            else get_partition_file_stats(table)
        ).values()
    )


def compact_batches(
    table: BatchTable,
    target_file_bytes: int = TARGET_FILE_BYTES,
    clock: datetime | None = None,
    load_of: Callable[[int], Any] = lambda batch_id: None,
    least_growth: float = 0.0,
) -> int:
    """Compact the small files of adjacent batches without a shuffle, and return the number of merges.

    Folders of at least half the target size are never merged with others, nor are batches that ``load_of`` maps to
    different loads. A folder is skipped until later ones add ``least_growth`` times its size, so frequent small runs
    do not rewrite it every time. Each merge commits independently, so the next run resumes after an interruption.
    """
    clock = clock_or_now(clock)
    stats = get_batch_file_stats(table)

    def compaction_key(folder: BatchFolder) -> tuple:
        return load_of(folder.first), (
            folder if 2 * stats[folder].bytes >= target_file_bytes else None
        )

    merge_tasks = []
    for _, group in groupby(stats, compaction_key):
        folders = list(group)
        group_stats = Footprint.total(map(stats.get, folders))
        while (
            len(folders) > 1
            and group_stats.bytes < (1 + least_growth) * stats[folders[0]].bytes
        ):
            group_stats = Footprint.total(map(stats.get, folders := folders[1:]))
        is_compacted = len(folders) == 1 and folders[0].is_merged
        if (
            not is_compacted
            and (target_file_count := group_stats.files_needed(target_file_bytes))
            < group_stats.files
        ):
            merge_tasks.append(partial(table.merge, folders, target_file_count, clock))
    run_concurrently(table.spark, *merge_tasks)
    table.register()
    return len(merge_tasks)


def compact(
    table: SnapshotTable,
    target_file_bytes: int = TARGET_FILE_BYTES,
    clock: datetime | None = None,
) -> list[str]:
    """Compact partitions that have more files than their size requires, without a shuffle, and return their names.

    Partitions are rewritten concurrently and committed independently, so the next run resumes after an interruption.
    """

    def compact_partition(partition: str, files: int) -> None:
        commit = Change(
            "COMPACT",
            clock,
            {"partition": partition, "target_file_bytes": target_file_bytes},
        )
        if table.partition_by is None:
            table.overwrite(table.read().coalesce(files), commit)
        else:
            table.replace_partitions(
                [partition], table.read(partitions=[partition]).coalesce(files), commit
            )

    compaction_plan = {
        partition: target_file_count
        for partition, stats in get_partition_file_stats(table).items()
        if (target_file_count := stats.files_needed(target_file_bytes)) < stats.files
    }
    run_concurrently(
        table.spark,
        *(partial(compact_partition, *job) for job in compaction_plan.items()),
    )
    return sorted(compaction_plan)


def write_clustered(
    table: SnapshotTable,
    df: DataFrame,
    columns: Sequence[str],
    files: int,
    commit: Change = Change("OPTIMIZE"),
) -> None:
    """Overwrite the table with ``files`` files that each cover a narrow range of every clustering column.

    A plain sort would cluster only the first column. Instead, the other columns are bucketed into quantile stripes,
    and rows are sorted by stripe and then by the first column, so that the files tile the value space. The sort
    direction alternates between stripes, which keeps a file's range narrow when it crosses a stripe boundary.
    """
    stripe_count = int(files ** (1 / len(columns)) + 1e-9)
    striped, stripe_cols = df, []
    for index, name in enumerate(columns[1:] if stripe_count > 1 else []):
        if boundaries := _quantile_boundaries(df, name, stripe_count):
            stripe_cols.append(f"_stripe_{index}")
            striped = with_bucket_index(
                striped,
                stripe_cols[-1],
                F.col(quoted(name)),
                F.lit(boundaries),
                len(boundaries),
            )
    odd_stripes_desc = F.when(
        sum(map(F.col, stripe_cols), F.lit(0)) % 2 == 1, F.col(quoted(columns[0]))
    ).desc()
    # The tie-breaker allows rows with identical clustering values to be split across partitions.
    sort_keys = [*stripe_cols, odd_stripes_desc, *map(quoted, columns), "_tie"]
    partitioned = striped.withColumn("_tie", row_salt(df)).repartitionByRange(
        files, *sort_keys
    )
    clustered = partitioned.drop(*stripe_cols, "_tie").sortWithinPartitions(
        *map(quoted, columns)
    )
    table.overwrite(clustered, commit.keeping(**{CLUSTERING: list(columns)}))


def optimize(
    table: SnapshotTable,
    columns: Sequence[str],
    target_file_bytes: int = TARGET_FILE_BYTES,
    clock: datetime | None = None,
) -> bool:
    """Cluster and compact a table. Returns False without writing if it has no data or already has this layout."""
    parameters = {"columns": list(columns), "target_file_bytes": target_file_bytes}
    last_write = _find_last_write_version(table)
    if not table.version().folders or (last_write.operation, last_write.parameters) == (
        "OPTIMIZE",
        parameters,
    ):
        return False
    file_count = get_table_file_stats(table).files_needed(target_file_bytes)
    write_clustered(
        table, table.read(), columns, file_count, Change("OPTIMIZE", clock, parameters)
    )
    return True


def file_ranges(table: SnapshotTable) -> DataFrame:
    """Return ``file_path``, ``file_bytes``, ``row_count`` and each clustering column's min and max per active file.

    The statistics are computed on first use and cached under the table's path.
    """
    columns = table.properties.get(CLUSTERING, [])
    ranges = (
        table.read()
        .groupBy("_metadata.file_path", "_metadata.file_size")
        .agg(
            F.count("*").alias("row_count"),
            *(
                agg_fn(quoted(name)).alias(f"{agg_fn.__name__}_{name}")
                for name in columns
                for agg_fn in (F.min, F.max)
            ),
        )
        .withColumn("file_path", decode_path("file_path"))
        .withColumnRenamed("file_size", "file_bytes")
    )
    cache_location = Location(
        table.spark,
        f"{table.path}/file_ranges/{_find_last_write_version(table).number:08d}",
    )
    write_once(ranges, cache_location)
    return table.spark.read.schema(ranges.schema).parquet(cache_location.path)


def read_between(table: SnapshotTable, column: str, low: Any, high: Any) -> PrunedRead:
    """Read the rows whose clustering column is in ``[low, high]``, pruning files by their min/max statistics."""
    can_match = (F.col(quoted(f"min_{column}")) <= F.lit(high)) & (
        F.col(quoted(f"max_{column}")) >= F.lit(low)
    )
    ranges = file_ranges(table)
    schema = table.version().schema
    total_count, matching_count = ranges.agg(
        F.count("*"), F.count_if(can_match)
    ).first()
    if not matching_count:
        df = from_records(table.spark, [], schema)
    elif matching_count <= MOST_NAMED_FILES:
        paths = (
            row.file_path
            for row in ranges.filter(can_match).select("file_path").collect()
        )
        df = table.spark.read.schema(schema).parquet(*paths)
    else:
        df = table.read()
    return PrunedRead(
        df.filter(F.col(quoted(column)).between(F.lit(low), F.lit(high))),
        matching_count,
        total_count,
    )


def layout_report(table: SnapshotTable) -> DataFrame:
    """Return :func:`file_ranges` with the table format and each file's overlap count per clustering column.

    The files overlapping a range are those that start at or before its end, minus those that end before its start, so
    a single sweep over the sorted endpoints avoids a pairwise comparison.
    """
    columns = table.properties.get(CLUSTERING, [])
    report = ranges = file_ranges(table)
    for name in columns:
        bounds = F.posexplode(
            F.array(quoted(f"min_{name}"), quoted(f"max_{name}"))
        ).alias("is_end", "point")
        endpoints = ranges.select(
            "file_path", F.isnull(quoted(f"min_{name}")).alias("is_empty"), bounds
        )
        running_counts = with_running_sum(
            endpoints,
            ["is_empty"],
            ["point", "is_end", "file_path"],
            started=1 - F.col("is_end"),
            ended="is_end",
        )
        overlaps = F.expr(
            "sum(CASE WHEN is_empty THEN 0 WHEN is_end = 1 THEN started - 1 ELSE -ended END)"
        )
        report = report.join(
            running_counts.groupBy("file_path").agg(overlaps.alias(f"overlaps_{name}")),
            "file_path",
        )
    return report.select(
        F.lit("parquet").alias("format"),
        F.lit(",".join(columns)).alias("clustering_columns"),
        "*",
    )


def _find_last_write_version(table: SnapshotTable) -> Version:
    version = table.version()
    while (
        version.number > 0
        and table.version(version.number - 1).folders == version.folders
    ):
        version = table.version(version.number - 1)
    return version


def _quantile_boundaries(df: DataFrame, name: str, stripe_count: int) -> list[Any]:
    """Estimate quantile boundaries for a column of any orderable type, sampling a few hundred values per stripe."""
    fraction = min(1.0, _SAMPLES_PER_STRIPE * stripe_count / max(df.count(), 1))
    sample = sorted(
        row[0]
        for row in df.select(quoted(name)).sample(fraction, seed=0).dropna().collect()
    )
    return (
        sorted(
            {
                sample[len(sample) * index // stripe_count]
                for index in range(1, stripe_count)
            }
        )
        if sample
        else []
    )
