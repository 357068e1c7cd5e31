"""Load input tables from a data directory, each stored as ``NAME.parquet`` (a single file or a directory)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from siltline.sources.filesystem import Location
from siltline.sources.landing import UNLIMITED_FILE_AGE_OPTIONS

_RESPONSE_COLUMNS = "http_status int, fetched_at timestamp, body string"
_QUAKE_COLUMNS = (
    "event_id string, title string, magnitude double, place string, event_time bigint, "
    "longitude double, latitude double, depth_km double, tsunami_flag bigint"
)
_LINEAGE_COLUMNS = "_ingested_at timestamp, _source_file string"

FILE_SCHEMA = "file_name string, modified_at timestamp, file_text string"
LINE_SCHEMA = "line_id bigint, batch_no int, file_path string, landed_at timestamp, line_text string"
MESSAGE_SCHEMA = "msg_offset bigint, msg_partition bigint, topic string, msg_key binary, msg_value binary, enqueued_at timestamp"

SCHEMAS = {
    "tick_messages": MESSAGE_SCHEMA,
    "quote_responses": f"request_id bigint, symbol string, {_RESPONSE_COLUMNS}",
    "news_responses": f"request_id bigint, feed string, symbol string, {_RESPONSE_COLUMNS}",
    "quake_responses": f"request_id bigint, {_RESPONSE_COLUMNS}",
    "directory_responses": f"request_id bigint, country string, {_RESPONSE_COLUMNS}",
    "news_files": FILE_SCHEMA,
    "ranking_files": FILE_SCHEMA,
    "track_files": FILE_SCHEMA,
    "quake_lines": LINE_SCHEMA,
    "quake_bronze": (
        f"arrival_id bigint, {_QUAKE_COLUMNS}, aftershock_risk_score double, unauthorized_sensor_data string, "
        f"_rescued_data string, {_LINEAGE_COLUMNS}"
    ),
    "quake_current": f"{_QUAKE_COLUMNS}, {_LINEAGE_COLUMNS}, _row_num int, _updated_at timestamp",
    "quake_history": f"{_QUAKE_COLUMNS}, {_LINEAGE_COLUMNS}, valid_from timestamp, valid_to timestamp, is_current boolean",
}

# Compressed payloads take far longer to parse than to read, and a small table has too few row groups to use
# every core. Tables below these thresholds, in bytes per core, are repartitioned before parsing.
_MIB = 1024 * 1024
_REPARTITION_THRESHOLD_BYTES = {
    "tick_messages": _MIB,
    "quote_responses": 4 * _MIB,
    "quake_lines": 4 * _MIB,
    "news_files": 8 * _MIB,
    "news_responses": 64 * _MIB,
    "quake_responses": 64 * _MIB,
    "directory_responses": 64 * _MIB,
    "ranking_files": 64 * _MIB,
    "track_files": 64 * _MIB,
}
_MIN_TASK_BYTES = 128 * 1024
# Parquet streams split a large backlog into multiple micro-batches. Results do not depend on batch boundaries.
BATCH_BYTES = 256 * 1024 * _MIB


@dataclass(frozen=True)
class ArchiveFeed:
    """A feed that reads directly from a table with one landed file per row. Micro-batches are limited by byte size."""

    spark: SparkSession
    data_dir: str
    name: str

    def stream(self, max_files: int | None = None) -> DataFrame:
        if max_files is not None:
            raise ValueError(
                "an archive cannot be limited to a number of files; replay it in bundles instead"
            )
        return load_stream(self.spark, self.data_dir, self.name)

    def file_count(self) -> int:
        return load(self.spark, self.data_dir, self.name).count()


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return _repartition_if_small(
        load_without_repartition(spark, data_dir, table), data_dir, table
    )


def load_without_repartition(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read an input table like :func:`load`, but without repartitioning small tables."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def load_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a stream. The path is a brace glob because file streams reject a single-file path."""
    return _repartition_if_small(
        read_parquet_stream(spark, SCHEMAS[table], f"{data_dir}/{{{table}.parquet}}"),
        data_dir,
        table,
    )


def read_parquet_stream(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Stream Parquet files, splitting a large backlog into micro-batches of about ``BATCH_BYTES``."""
    return (
        spark.readStream.schema(schema)
        .options(**UNLIMITED_FILE_AGE_OPTIONS, maxBytesPerTrigger=BATCH_BYTES)
        .parquet(path)
    )


def get_table_size_bytes(spark: SparkSession, data_dir: str, table: str) -> int:
    """Return the storage size of an input table in bytes."""
    return Location(spark, f"{data_dir}/{table}.parquet").total_bytes()


def _repartition_if_small(df: DataFrame, data_dir: str, table: str) -> DataFrame:
    if table not in _REPARTITION_THRESHOLD_BYTES:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = get_table_size_bytes(df.sparkSession, data_dir, table)
    num_partitions = min(cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions, df.columns[0])
        if num_partitions > 1
        and size_bytes < cores * _REPARTITION_THRESHOLD_BYTES[table]
        else df
    )
