"""Reports computed directly from the chart files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline.functions.text import comma_pieces, parse_grouped_integer, percentage
from siltline.operators.dedup import latest_per_key
from siltline.operators.models import with_nearest_centre
from siltline.plans.tracks.tables import MAX_STREAM_DIGITS
from siltline.sources.csv_text import (
    cell,
    parse_csv_records,
    get_header_names,
    with_header,
)
from siltline.sources.datasets import load
from siltline.sources.workspace import materialize

_AUDIO_FEATURES = ("energy", "dance", "acoustic")


def get_latest_records(
    files: DataFrame, required: dict[str, Column], **optional: Column
) -> DataFrame:
    """Return the given columns from the latest record per ``track_id`` that has no null ``required`` column."""
    recency_order = ["modified_at", "file_name", "line_no"]
    columns = {"track_id": cell("Track ID"), **required, **optional}
    records = (
        parse_csv_records(files)
        .withColumns(columns)
        .select(*columns, *recency_order)
        .dropna(subset=["track_id", *required])
    )
    return latest_per_key(records, ["track_id"], recency_order).drop(*recency_order)


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Compare each file's header with the baseline, taken from the earliest file that has a header."""
    headers = with_header(files).select(
        "file_name", "modified_at", "lines", get_header_names().alias("names")
    )
    earliest = (
        headers.filter(F.size("names") > 0)
        .agg(F.min_by("names", F.struct("modified_at", "file_name")))
        .first()
    )
    baseline = F.lit(earliest[0] or []).cast("array<string>")

    def format_names(names: Column) -> Column:
        return F.array_join(F.sort_array(names), "|")

    return headers.select(
        "file_name",
        F.size("names").alias("column_count"),
        F.size("lines").cast("bigint").alias("record_count"),
        format_names(F.array_except("names", baseline)).alias("added_columns"),
        format_names(F.array_except(baseline, "names")).alias("missing_columns"),
        (
            F.array_intersect("names", baseline) != F.array_intersect(baseline, "names")
        ).alias("reordered"),
    )


def aggregate_streams_by_artist(files: DataFrame) -> DataFrame:
    """Sum streams per artist from each track's latest record. A collaboration counts in full for each artist."""
    streams = parse_grouped_integer(cell("Streams (total)"), MAX_STREAM_DIGITS)
    tracks = get_latest_records(files, {"streams": streams}, artists=cell("Artist(s)"))
    track_artists = tracks.withColumn("artists", comma_pieces("artists")).withColumn(
        "artist", F.explode("artists")
    )
    return track_artists.groupBy("artist").agg(
        F.count("*").alias("track_count"),
        F.count_if(F.size("artists") == 1).alias("solo_tracks"),
        F.sum("streams").alias("total_streams"),
        F.min_by("track_id", F.struct(-F.col("streams"), "track_id")).alias(
            "best_track_id"
        ),
    )


def cluster_by_audio_features(files: DataFrame, styles: int) -> DataFrame:
    """Cluster tracks into ``styles`` groups by energy, dance and acoustic percentages, adding each one's centroid."""
    features = {
        f"{name}_pct": percentage(cell(f"{name.title()} %")) for name in _AUDIO_FEATURES
    }
    clustered = with_nearest_centre(
        materialize(get_latest_records(files, features)), list(features), styles
    )
    centroid_columns = {
        f"centre_{name}": F.col("centre")[index]
        for index, name in enumerate(_AUDIO_FEATURES)
    }
    return clustered.withColumns(centroid_columns).drop("centre")


def tracks_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each chart file's added, missing and reordered columns, to catch schema drift before a load."""
    return detect_header_drift(load(spark, data_dir, "track_files"))


def tracks_artist_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's track counts, total streams and most streamed track."""
    return aggregate_streams_by_artist(load(spark, data_dir, "track_files"))


def tracks_sound_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each track to one of six audio feature clusters."""
    return cluster_by_audio_features(load(spark, data_dir, "track_files"), styles=6)
