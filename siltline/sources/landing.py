"""Read and write raw files in landing directories.

The readers return the same columns as the archive tables in :mod:`siltline.sources.datasets`, so every job can run
against either a landing directory or its Parquet archive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Protocol
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from siltline.sources.filesystem import Location

# By default, a file stream skips new files modified more than a week before the latest file.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
# Standard CSV escapes quotes by doubling them and preserves whitespace. Spark's defaults differ.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class FileFeed(Protocol):
    """A source of landed files, as rows with at least ``file_name``, ``modified_at`` and ``file_text``."""

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream unprocessed files, at most ``max_files`` per micro-batch."""

    def file_count(self) -> int:
        """Return the number of files landed so far."""


@dataclass(frozen=True)
class LandingFolder:
    """A directory of text files, read recursively. With ``per_line``, each line becomes its own ``file_text`` row."""

    spark: SparkSession
    path: str
    per_line: bool = False

    def read(self) -> DataFrame:
        """Read all files into columns ``file_name``, ``file_path``, ``modified_at`` and ``file_text``."""
        return _to_file_rows(
            self.spark.read.text(
                self.path, wholetext=not self.per_line, recursiveFileLookup=True
            )
        )

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream files with the same columns as :meth:`read`, creating the directory if it does not exist."""
        return _to_file_rows(
            self._new_files(max_files).text(self.path, wholetext=not self.per_line)
        )

    def stream_splits(self, max_files: int | None = None) -> DataFrame:
        """Stream LF- or CRLF-terminated lines as ``file_name``, ``file_path``, ``line_text`` and ``split_start``.

        Large files are split across tasks. ``split_start`` is the byte offset of the input split a line was read from.
        """
        return (
            self._new_files(max_files)
            .text(self.path, lineSep="\n")
            .select(
                decode_path("_metadata.file_name").alias("file_name"),
                decode_path("_metadata.file_path").alias("file_path"),
                F.expr(
                    r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
                ),
                F.col("_metadata.file_block_start").alias("split_start"),
            )
        )

    def stream_lines(self, max_files: int | None = None) -> DataFrame:
        """Stream lines as ``batch_no``, ``file_path``, ``landed_at`` and ``line_text``.

        ``batch_no`` is parsed from a subdirectory named ``batch_N``. Large files are split across tasks.
        """
        return (
            replace(self, per_line=True)
            .stream(max_files)
            .select(
                F.regexp_extract("file_path", r".*/batch_(\d+)/", 1)
                .try_cast("int")
                .alias("batch_no"),
                "file_path",
                F.col("modified_at").alias("landed_at"),
                F.col("file_text").alias("line_text"),
            )
        )

    def read_csv(self, schema: StructType | str | None = None) -> DataFrame:
        """Read CSV files that share a header, inferring the schema if none is given.

        Unlike :meth:`read`, this splits large files across tasks. A mismatched header raises an error.
        """
        options = {**CSV_OPTIONS, "enforceSchema": False, "recursiveFileLookup": True}
        return self.spark.read.csv(
            self.path, schema, inferSchema=schema is None, **options
        )

    def file_count(self) -> int:
        return (
            self.spark.read.format("binaryFile")
            .load(self.path, recursiveFileLookup=True)
            .count()
        )

    def _new_files(self, max_files: int | None) -> DataStreamReader:
        Location(self.spark, self.path).make_folder()
        reader = self.spark.readStream.options(
            **UNLIMITED_FILE_AGE_OPTIONS, recursiveFileLookup=True
        )
        return (
            reader
            if max_files is None
            else reader.option("maxFilesPerTrigger", max_files)
        )


@dataclass(frozen=True)
class UnionFeed:
    """A union of feeds that share one checkpoint. ``max_files`` applies to each feed separately."""

    feeds: Sequence[FileFeed]

    def stream(self, max_files: int | None = None) -> DataFrame:
        def with_file_path(files_df: DataFrame) -> DataFrame:
            path = F.col(
                "file_path" if "file_path" in files_df.columns else "file_name"
            )
            return files_df.select(
                "file_name", path.alias("file_path"), "modified_at", "file_text"
            )

        return reduce(
            DataFrame.union,
            (with_file_path(feed.stream(max_files)) for feed in self.feeds),
        )

    def file_count(self) -> int:
        return sum(feed.file_count() for feed in self.feeds)


def decode_path(uri: Column | str) -> Column:
    """Decode a percent-encoded path from Spark's file metadata, without converting plus signs to spaces."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def land_documents(
    documents_df: DataFrame, landing_dir: str, max_records_per_file: int
) -> str:
    """Write a column of JSON strings as JSON Lines files in a new subdirectory, and return its path.

    File streams ignore paths they have already processed, so each write must use a unique path.
    """
    target = Location(
        documents_df.sparkSession, f"{landing_dir}/run-{uuid4().hex}.json"
    )
    staging_dir = target.hidden_sibling("draft")
    documents_df.write.option("maxRecordsPerFile", max_records_per_file).text(
        staging_dir.path
    )
    staging_dir.move_to(target)
    return target.path


def overwrite_json_lines(df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite a directory with ``df`` in JSON Lines format, and return the data as read back.

    The previous contents stay in place until the write completes, and are then moved to a hidden backup path.
    """
    target = Location(df.sparkSession, output_dir)
    staging_dir = target.hidden_sibling("draft")
    df.write.json(staging_dir.path)
    target.set_aside()
    staging_dir.move_to(target)
    return df.sparkSession.read.schema(df.schema).json(output_dir)


def _to_file_rows(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        decode_path("_metadata.file_name").alias("file_name"),
        decode_path("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("file_text"),
    )
