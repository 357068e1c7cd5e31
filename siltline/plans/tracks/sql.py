"""DuckDB reference SQL defining the expected results of the track queries."""

from siltline.plans.sql_parts import split_distinct_csv, csv_cell, csv_ctes

_CHART = f"""{csv_ctes("track_files")},
chart AS (
    SELECT file_name AS source_filename, modified_at, line_no, {csv_cell("Track ID")} AS track_id,
        {csv_cell("Track Name")} AS track_name, {csv_cell("Artist(s)")} AS artists,
        {csv_cell("Release Year")} AS release_year, {csv_cell("Streams (total)")} AS streams,
        {csv_cell("Tempo (BPM)")} AS tempo, {csv_cell("Energy %")} AS energy_pct, {csv_cell("Dance %")} AS dance_pct,
        {csv_cell("Acoustic %")} AS acoustic_pct, {csv_cell("Live %")} AS live_pct
    FROM records
)"""

_LATEST_RECORDS = f"""{_CHART},
newest AS (
    SELECT * REPLACE (TRY_CAST(replace(streams, ',', '') AS BIGINT) AS streams) FROM chart
    WHERE track_id IS NOT NULL AND regexp_full_match(replace(chart.streams, ',', ''), '[0-9]{{1,15}}')
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY modified_at DESC, source_filename DESC, line_no DESC) = 1
)"""


def _cast_percentages_sql(*names: str) -> str:
    predicate = "regexp_full_match({0}, '[0-9]+') AND TRY_CAST({0} AS INT) <= 100"
    return ", ".join(
        f"if({predicate.format(name)}, TRY_CAST({name} AS INT), NULL) AS {name}"
        for name in names
    )


TRACKS_BRONZE_INGEST = (
    f"WITH {_CHART} SELECT * EXCLUDE (modified_at, line_no) FROM chart"
)

TRACKS_CSV_EXPORT = TRACKS_BRONZE_INGEST

TRACKS_SILVER_UPSERT = f"""
WITH {_LATEST_RECORDS}
SELECT track_id, track_name, artists, streams, {_cast_percentages_sql("energy_pct", "dance_pct", "live_pct")}, source_filename
FROM newest"""

TRACKS_ARTIST_TOTALS = f"""
WITH {_LATEST_RECORDS},
credits AS (SELECT track_id, streams, {split_distinct_csv("artists")} AS names FROM newest)
SELECT artist, count(*) AS track_count, count(*) FILTER (len(names) = 1) AS solo_tracks,
    CAST(sum(streams) AS BIGINT) AS total_streams, first(track_id ORDER BY streams DESC, track_id) AS best_track_id
FROM (SELECT *, unnest(names) AS artist FROM credits) GROUP BY artist"""

TRACK_AUDIO_FEATURES = f"""
WITH {_CHART}
SELECT track_id, energy_pct, dance_pct, acoustic_pct
FROM (SELECT * REPLACE ({_cast_percentages_sql("energy_pct", "dance_pct", "acoustic_pct")}) FROM chart)
WHERE track_id IS NOT NULL AND energy_pct + dance_pct + acoustic_pct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY modified_at DESC, source_filename DESC, line_no DESC) = 1"""

TRACKS_HEADER_DRIFT = f"""
WITH {csv_ctes("track_files")},
named AS (
    SELECT file_name, track_files.modified_at,
        coalesce([name FOR name, place IN header IF name <> '' AND list_position(header, name) = place], []) AS names,
        (SELECT count(*) FROM records WHERE records.file_name = track_files.file_name) AS record_count
    FROM track_files LEFT JOIN headers USING (file_name)
),
earliest AS (
    SELECT coalesce(first(names ORDER BY modified_at, file_name), []) AS baseline FROM named WHERE len(names) > 0
)
SELECT file_name, CAST(len(names) AS INT) AS column_count, record_count,
    array_to_string(list_sort([name FOR name IN names IF NOT list_contains(baseline, name)]), '|') AS added_columns,
    array_to_string(list_sort([name FOR name IN baseline IF NOT list_contains(names, name)]), '|') AS missing_columns,
    [name FOR name IN names IF list_contains(baseline, name)]
        <> [name FOR name IN baseline IF list_contains(names, name)] AS reordered
FROM named, earliest"""
