"""Load chart files into an append-only bronze table and a typed silver table with the latest record per track."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltline.functions.columns import quoted
from siltline.functions.text import parse_grouped_integer, percentage
from siltline.functions.times import clock_or_now, utc_day
from siltline.operators.dedup import latest_per_key
from siltline.operators.formats import (
    CsvFiles,
    CsvLines,
    get_payload_column,
    parse_batch,
)
from siltline.operators.quality import add_quarantine_metadata, split_by_contract
from siltline.operators.upsert import upsert_into
from siltline.sources.batch_table import BatchTable
from siltline.sources.catalog import Namespace
from siltline.sources.datasets import load, load_stream
from siltline.sources.landing import CSV_OPTIONS, LandingFolder
from siltline.sources.records import as_schema
from siltline.sources.schema_log import SchemaLog
from siltline.sources.snapshot_table import LAST_BATCH, Change, SnapshotTable
from siltline.sources.workspace import materialize, make_scratch_path
from siltline.streaming.ingest import ingest

log = logging.getLogger(__name__)

# Maps chart file headers to the column names used in typed tables and reports.
CHART_COLUMNS = {
    "Track ID": "track_id",
    "Track Name": "track_name",
    "Artist(s)": "artists",
    "Release Year": "release_year",
    "Streams (total)": "streams",
    "Tempo (BPM)": "tempo",
    "Energy %": "energy_pct",
    "Dance %": "dance_pct",
    "Acoustic %": "acoustic_pct",
    "Live %": "live_pct",
}
MAX_STREAM_DIGITS = 15

_PERCENTAGE_COLUMNS = [
    column for header, column in CHART_COLUMNS.items() if header.endswith("%")
]
_RECENCY_ORDER = ["modified_at", "source_filename", "line_no"]


def ingest_chart_files(
    source: DataFrame, checkpoint: str, schema_location: str, target: BatchTable
) -> int:
    """Append records from new chart files to the bronze table, as string columns named after their headers.

    ``source`` is either a folder's ``stream_splits``, which supports files of any size, or a stream with one complete
    ``file_text`` per row, such as an archive. Returns the table's total row count.
    """
    is_whole_file = "file_text" in source.columns
    with_audit_columns = source.select(
        *(
            ["file_text"]
            if is_whole_file
            else ["file_path", "line_text", "split_start"]
        ),
        F.col("file_name").alias("source_filename"),
        F.current_timestamp().alias("ingested_at"),
        utc_day("current_timestamp()").alias("ingested_date"),
    )
    ingest(
        with_audit_columns,
        CsvFiles() if is_whole_file else CsvLines(),
        target,
        checkpoint,
        schema_location,
    )
    row_count = target.read().count()
    log.info("%s holds %d rows", target.name or target.path, row_count)
    return row_count


def upsert_tracks(
    files: DataFrame,
    run_no: int,
    tracks: SnapshotTable,
    quarantine: BatchTable,
    clock: datetime | None = None,
) -> None:
    """Upsert one run's chart files into the tracks table, evolving the schema to add new columns.

    Records without a track ID or a parseable stream count are quarantined. Runs are numbered sequentially from 0,
    and replaying a run that has already been applied is a no-op.
    """
    if run_no <= tracks.last_batch:
        return
    clock = clock_or_now(clock)
    csv_format = CsvFiles(
        hints=dict.fromkeys(["Track ID", "Streams (total)"], "string"),
        renames=CHART_COLUMNS,
    )
    records = materialize(
        parse_batch(
            files.selectExpr(
                "file_name AS source_filename", "modified_at", "file_text"
            ),
            csv_format,
        )
    )
    streams = parse_grouped_integer("streams", MAX_STREAM_DIGITS)
    violations = {
        "missing_track_id": F.isnull("track_id"),
        "bad_streams": streams.isNull(),
    }
    valid, rejected = split_by_contract(records, violations)
    quarantine.append(add_quarantine_metadata(rejected, clock), run_no)

    numeric_columns = {
        "streams": streams,
        **{
            name: percentage(quoted(name))
            for name in _PERCENTAGE_COLUMNS
            if name in valid.columns
        },
    }
    updates = latest_per_key(valid, ["track_id"], _RECENCY_ORDER).withColumns(
        numeric_columns
    )
    if tracks.exists():
        # An update replaces the whole row, so target columns missing from this run's files must be set to null.
        updates = updates.unionByName(tracks.read().limit(0), allowMissingColumns=True)
    commit_info = Change("MERGE", clock, {"run_no": run_no}, {LAST_BATCH: run_no})
    upsert_into(tracks, updates, ["track_id"], _RECENCY_ORDER, commit_info, evolve=True)


def export_charts(files: DataFrame, output_dir: str) -> StructType:
    """Write all chart records as CSV with a unified header, for readers that bind by position. Returns the schema."""
    csv_format = CsvFiles(hints=dict.fromkeys(CHART_COLUMNS, "string"))
    records = parse_batch(
        files.selectExpr("file_name AS source_filename", "file_text"), csv_format
    )
    records.write.csv(output_dir, **CSV_OPTIONS)
    return records.schema


def tracks_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all chart files into the bronze table and return its records."""
    namespace = Namespace.scratch(spark, "tracks")
    schema_location = namespace.schema_path("charts")
    source = load_stream(spark, data_dir, "track_files")
    ingest_chart_files(
        source,
        namespace.checkpoint_path("charts"),
        schema_location,
        namespace.batch_table("bronze"),
    )
    schema = SchemaLog(spark, schema_location).latest()
    payload_columns = (
        get_payload_column(schema, header).alias(column)
        for header, column in CHART_COLUMNS.items()
    )
    return namespace.read("bronze").select("source_filename", *payload_columns)


def tracks_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks table after two upsert runs: one for the first week's files and one for the rest."""
    root = make_scratch_path(spark, "tracks")
    tracks = SnapshotTable(spark, f"{root}/silver")
    quarantine = BatchTable(spark, f"{root}/quarantine")
    files = load(spark, data_dir, "track_files")
    is_first_week = F.col("modified_at") < datetime(2026, 3, 8, tzinfo=UTC)
    for run_no, file_filter in enumerate([is_first_week, ~is_first_week]):
        upsert_tracks(files.filter(file_filter), run_no, tracks, quarantine)
    return tracks.read().to(
        as_schema(
            "track_id string, track_name string, artists string, streams bigint, "
            "energy_pct int, dance_pct int, live_pct int, source_filename string"
        )
    )


def tracks_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all chart records with a unified header and read them back with a standard CSV reader."""
    export_folder = LandingFolder(spark, make_scratch_path(spark, "chart-export"))
    records = export_folder.read_csv(
        export_charts(load(spark, data_dir, "track_files"), export_folder.path)
    )
    return records.withColumnsRenamed(CHART_COLUMNS).select(
        "source_filename", *CHART_COLUMNS.values()
    )
