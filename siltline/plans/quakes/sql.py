"""DuckDB SQL that defines the expected results of the seismic queries."""

from siltline.plans.sql_parts import (
    json_integer,
    json_number,
    json_object,
    json_string,
    plain_decimal,
    response_objects,
    utc,
    utc_day,
)

_CLOCK = "TIMESTAMP '2026-03-15'"
_FIELDS = "event_id, title, magnitude, place, event_time, longitude, latitude, depth_km, tsunami_flag"
_MIGRATED = _FIELDS.replace("place", "place AS location_name")
_TRACKED = "struct_pack(magnitude, depth_km, event_time)"
_LATEST_FIRST_ORDER = "event_time DESC NULLS LAST, arrival_id DESC"
_OLD_AND_NEW_COLUMNS = ", ".join(
    f"{side}.{name} AS {side}_{name}"
    for name in ("magnitude", "depth_km", "event_time")
    for side in ("old", "new")
)


def _changed_columns_sql(*columns: str) -> str:
    comparisons = (
        f"if(old.{name} IS DISTINCT FROM new.{name}, '{name}', NULL)"
        for name in columns
    )
    return f"concat_ws(',', {', '.join(comparisons)})"


def _history_as_of_sql(as_of: str) -> str:
    return f"""
    SELECT * FROM history WHERE valid_from <= {as_of} AND (valid_to IS NULL OR valid_to > {as_of})
    QUALIFY valid_from = max(valid_from) OVER (PARTITION BY event_id)"""


def _nearby_pairs_sql(km: int, milliseconds: int) -> str:
    return f"""
epicentres AS (
    SELECT * FROM staged WHERE event_time IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
close_pairs AS (
    SELECT a.event_id AS first_event_id, b.event_id AS second_event_id, abs(a.event_time - b.event_time) AS gap_ms,
        2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(a.latitude - b.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)
        ))) AS distance_km
    FROM epicentres AS a JOIN epicentres AS b
        ON b.event_time BETWEEN a.event_time - {milliseconds} AND a.event_time + {milliseconds}
    WHERE distance_km <= {km}
)"""


def _scd2_merge_sql(may_open: str) -> str:
    return f"""
WITH {_BRONZE}, {_HISTORY},
opening AS (
    SELECT event_id FROM staged LEFT JOIN (SELECT * FROM history WHERE is_current) AS stored USING (event_id)
    GROUP BY event_id HAVING bool_or(staged.tracked IS DISTINCT FROM stored.tracked) AND bool_and({may_open})
),
marked AS (SELECT *, is_current AND event_id IN (SELECT event_id FROM opening) AS closes FROM history)
SELECT {_FIELDS}, CAST(NULL AS DOUBLE) AS aftershock_risk_score, valid_from, if(closes, {_CLOCK}, valid_to) AS valid_to,
    is_current AND NOT closes AS is_current
FROM marked
UNION ALL SELECT {_FIELDS}, aftershock_risk_score, {_CLOCK}, NULL, true FROM staged
SEMI JOIN opening USING (event_id)"""


_FEATURES = f"""
features AS (
    SELECT request_id, element_no AS feature_no, {utc("fetched_at")} AS fetched_at, {json_string("id")} AS event_id,
        {json_string("properties.title")} AS title, {json_number("properties.mag")} AS magnitude,
        {json_string("properties.place")} AS place, {json_integer("properties.time")} AS event_time,
        {json_number("geometry.coordinates[0]")} AS longitude, {json_number("geometry.coordinates[1]")} AS latitude,
        {json_number("geometry.coordinates[2]")} AS depth_km, {json_integer("properties.tsunami")} AS tsunami_flag
    FROM ({response_objects("quake_responses", "$.features")})
)"""

_LINES = f"""
documents AS (
    SELECT * EXCLUDE (parsed), if(len(json_keys(parsed)) = list_unique(json_keys(parsed)), parsed, NULL) AS doc
    FROM (SELECT *, {json_object("line_text")} AS parsed FROM quake_lines WHERE regexp_matches(line_text, '\\S'))
),
lines AS (
    SELECT *, {json_string("event_id")} AS event_id, {json_string("title")} AS title,
        {json_number("magnitude")} AS magnitude, {json_string("place")} AS place,
        {json_integer("event_time")} AS event_time, {json_number("longitude")} AS longitude,
        {json_number("latitude")} AS latitude, {json_number("depth_km")} AS depth_km,
        {json_integer("tsunami_flag")} AS tsunami_flag, {json_number("AFTERSHOCK_RISK_SCORE")} AS aftershock_risk_score,
        {json_string("UNAUTHORIZED_SENSOR_DATA")} AS unauthorized_sensor_data
    FROM documents
),
approved (name, kinds) AS (
    SELECT unnest(['event_id', 'title', 'place']), ['VARCHAR']
    UNION ALL SELECT unnest(['event_time', 'tsunami_flag']), ['BIGINT', 'UBIGINT']
    UNION ALL SELECT unnest(['magnitude', 'longitude', 'latitude', 'depth_km', 'AFTERSHOCK_RISK_SCORE']),
        ['BIGINT', 'UBIGINT', 'DOUBLE']
),
members AS (
    SELECT line_id, batch_no, field_name, json_type(item) AS kind, item ->> '$' AS raw_text,
        name IS NOT NULL AS is_approved, kind <> 'NULL' AND list_contains(kinds, kind) IS NOT TRUE AS is_misfit
    FROM (SELECT *, unnest(json_keys(doc)) AS field_name, unnest(json_extract(doc, '$.*')) AS item FROM documents)
    LEFT JOIN approved ON name = field_name
)"""

_BRONZE = f"""
bronze AS (SELECT *, {utc_day("_ingested_at")} AS load_day, {_TRACKED} AS tracked FROM quake_bronze),
clean AS (SELECT * FROM bronze WHERE event_id IS NOT NULL AND _rescued_data IS NULL),
staged AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {_LATEST_FIRST_ORDER}) = 1)"""

_HISTORY = f"""
history AS (
    SELECT * REPLACE ({utc("valid_from")} AS valid_from, {utc("valid_to")} AS valid_to), {_TRACKED} AS tracked
    FROM quake_history
),
active AS (SELECT * FROM history WHERE is_current QUALIFY valid_from = max(valid_from) OVER (PARTITION BY event_id))"""

_MERGED = f"""
winners AS (
    SELECT source.*, {_CLOCK} AS _updated_at FROM source LEFT JOIN quake_current AS target USING (event_id)
    WHERE target.event_id IS NULL OR source.event_time >= target.event_time
),
merged AS (
    SELECT * FROM winners UNION ALL BY NAME
    SELECT * REPLACE ({utc("_updated_at")} AS _updated_at) FROM quake_current ANTI JOIN winners USING (event_id)
)"""

# A stored row is only replaced by one with an equal or later event_time, so an initial row with a null time never is.
_LOADS = f"""{_BRONZE},
offers AS (
    SELECT *, DATE '0001-01-01' AS load_day FROM quake_current UNION ALL BY NAME
    SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY event_id, load_day ORDER BY {_LATEST_FIRST_ORDER}) = 1
),
actions AS (
    SELECT *, CASE
        WHEN row_number() OVER so_far = 1 THEN 'inserted'
        WHEN first_value(event_time) OVER so_far IS NOT NULL AND event_time = max(event_time) OVER so_far THEN 'updated'
        ELSE 'skipped' END AS action
    FROM offers WINDOW so_far AS (PARTITION BY event_id ORDER BY load_day)
)"""

STAGED_EVENTS = f"WITH {_BRONZE} SELECT {_FIELDS}, aftershock_risk_score FROM staged"

QUAKES_LAND_SNAPSHOT = f"""
WITH {_FEATURES}
SELECT * EXCLUDE (fetched_at) REPLACE (coalesce(magnitude, 0) AS magnitude, coalesce(tsunami_flag, 0) AS tsunami_flag)
FROM features"""

QUAKES_RESPONSES_TO_BRONZE = f"""
SELECT if({utc("fetched_at")} < TIMESTAMP '2026-03-01', 1, 2) AS batch_no, landed.*
FROM ({QUAKES_LAND_SNAPSHOT}) AS landed JOIN quake_responses USING (request_id)"""

QUAKES_BRONZE_INGEST = f"""
WITH {_LINES},
rescued AS (
    SELECT line_id, string_agg(field_name, ',' ORDER BY field_name) AS names FROM members
    WHERE is_misfit AND NOT (field_name = 'UNAUTHORIZED_SENSOR_DATA' AND kind = 'VARCHAR')
        AND lower(field_name) IN (SELECT lower(name) FROM approved UNION ALL SELECT 'unauthorized_sensor_data')
    GROUP BY line_id
)
SELECT line_id, {_FIELDS}, aftershock_risk_score, unauthorized_sensor_data,
    if(doc IS NULL, '_corrupt_record', names) AS rescued_fields, file_path AS _source_file
FROM lines LEFT JOIN rescued USING (line_id)"""

QUAKES_RESCUE_FROZEN_SCHEMA = f"""
WITH {_LINES}
SELECT line_id, field_name, if(is_approved, 'wrong_type', 'unknown_field') AS problem, raw_text FROM members
WHERE is_misfit
UNION ALL SELECT line_id, '_corrupt_record', 'corrupt', line_text FROM documents WHERE doc IS NULL"""

QUAKES_INFER_TYPES = f"""
WITH {_LINES},
filled AS (
    SELECT *, min(batch_no) OVER (PARTITION BY field_name) AS first_batch, kind LIKE '%BIGINT' AS is_integer,
        CASE WHEN is_integer OR kind = 'DOUBLE' THEN 'number'
             WHEN kind = 'BOOLEAN' THEN 'boolean' ELSE 'string' END AS family
    FROM members WHERE kind <> 'NULL'
),
types AS (
    SELECT field_name, count(*) FILTER (family = 'number') AS numbers, count(*) FILTER (family = 'boolean') AS booleans,
        count(*) FILTER (family = 'string') AS strings,
        CASE WHEN numbers > booleans AND numbers > strings
             THEN if(count(*) FILTER (is_integer) = numbers, 'long', 'double')
             WHEN booleans > numbers AND booleans > strings THEN 'boolean' ELSE 'string' END AS inferred_type
    FROM filled WHERE batch_no = first_batch GROUP BY field_name
)
SELECT field_name, first_batch, inferred_type, count(*) AS value_count,
    count(*) FILTER (CASE inferred_type
        WHEN 'long' THEN NOT is_integer WHEN 'double' THEN family <> 'number'
        WHEN 'boolean' THEN family <> 'boolean' END
    ) AS misfit_count
FROM filled JOIN types USING (field_name) GROUP BY ALL"""

QUAKES_BATCH_SCHEMA_REPORT = f"""
WITH {_LINES},
batches AS (SELECT batch_no, count(*) AS batch_records FROM documents WHERE doc IS NOT NULL GROUP BY ALL),
fields AS (SELECT field_name, min(batch_no) AS first_batch FROM members GROUP BY ALL)
SELECT batch_no, field_name, batch_records, count(kind) AS present_count, count(nullif(kind, 'NULL')) AS filled_count,
    batch_no = first_batch AS is_new
FROM (SELECT * FROM batches, fields) LEFT JOIN members USING (batch_no, field_name) GROUP BY ALL"""

QUAKES_ENFORCE_SCHEMA = f"""
WITH {_LINES},
judged AS (
    SELECT line_id, doc IS NULL OR line_id IN (SELECT line_id FROM members WHERE is_misfit OR NOT is_approved) AS is_bad
    FROM documents
)
SELECT file_path, count(is_bad) AS line_count, count(*) FILTER (is_bad) AS bad_lines,
    min(line_id) FILTER (is_bad) AS first_bad_line_id, bad_lines = 0 AS accepted,
    if(accepted, line_count, 0) AS stored_rows
FROM quake_lines LEFT JOIN judged USING (line_id) GROUP BY file_path"""

_WORKFLOW_RUNS = f"""{_LINES},
valid AS (
    SELECT * FROM lines ANTI JOIN (SELECT * FROM members WHERE is_misfit) USING (line_id) WHERE event_id IS NOT NULL
),
staged AS (
    SELECT *, {_TRACKED} AS tracked
    FROM valid JOIN (SELECT DISTINCT batch_no AS run FROM quake_lines) ON batch_no <= run
    QUALIFY row_number() OVER (PARTITION BY event_id, run ORDER BY event_time DESC NULLS LAST, line_id DESC) = 1
),
merges AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER runs AS opens,
        row_number() OVER runs = 1 OR first_value(event_time) OVER runs IS NOT NULL AS is_stored
    FROM staged WINDOW runs AS (PARTITION BY event_id ORDER BY run)
)"""

WORKFLOW_ROW_COUNTS = f"""
WITH {_WORKFLOW_RUNS},
runs AS (SELECT batch_no, {utc("max(landed_at)")} AS run_at FROM quake_lines GROUP BY batch_no)
SELECT unnest(['bronze', 'current', 'history']) AS table_name, batch_no,
    unnest([
        (SELECT count(*) FROM lines WHERE lines.batch_no <= runs.batch_no),
        (SELECT count(*) FROM merges WHERE run = runs.batch_no),
        (SELECT count(*) FROM merges WHERE opens AND run <= runs.batch_no)
    ]) AS row_count,
    run_at, run_at < TIMESTAMP '2026-03-17' AS past_retention
FROM runs"""

INGESTED_BATCHES = f"""
WITH {_LINES}
SELECT batch_no, count(line_id) AS row_count, count(DISTINCT line_id) AS distinct_lines,
    count(line_id) FILTER (doc IS NULL) AS corrupt_rows, count(DISTINCT file_path) AS source_files,
    count(DISTINCT event_id) AS event_count, count(aftershock_risk_score) AS scored_rows
FROM (SELECT DISTINCT batch_no FROM quake_lines) LEFT JOIN lines USING (batch_no) GROUP BY batch_no"""

QUAKES_WITHDRAW_FILES = f"""
WITH {_BRONZE},
repaired AS (
    SELECT * FROM clean ANTI JOIN (FROM bronze WHERE unauthorized_sensor_data IS NOT NULL) USING (_source_file)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {_LATEST_FIRST_ORDER}) = 1
)
SELECT event_id,
    CASE WHEN new.arrival_id IS NULL THEN 'deleted' WHEN new.arrival_id = old.arrival_id THEN 'kept'
         ELSE 'reverted' END AS outcome,
    if(outcome = 'kept', NULL, old._source_file) AS withdrawn_file,
    new.arrival_id, new.magnitude, new.place, new.event_time, new.depth_km, new._source_file
FROM staged AS old LEFT JOIN repaired AS new USING (event_id)"""

QUAKES_MEDALLION = f"""
WITH {_WORKFLOW_RUNS}
SELECT {_MIGRATED}, aftershock_risk_score, batch_no, count(*) FILTER (opens) OVER event AS version_count
FROM merges WINDOW event AS (PARTITION BY event_id) QUALIFY run = max(run) FILTER (is_stored) OVER event"""

QUAKES_SILVER_FIRST_LOAD = f"""
WITH {_BRONZE}
SELECT {_FIELDS}, aftershock_risk_score, {_CLOCK} AS _updated_at, {_CLOCK} AS valid_from,
    CAST(NULL AS TIMESTAMP) AS valid_to, true AS is_current
FROM staged"""

QUAKES_SCD1_UPSERT = f"""
WITH {_BRONZE}, source AS (SELECT * FROM staged), {_MERGED}
SELECT {_FIELDS}, _source_file, _updated_at FROM merged"""

QUAKES_GOVERNED_MERGE = f"""
WITH {_BRONZE},
source AS (
    SELECT * FROM clean WHERE unauthorized_sensor_data IS NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {_LATEST_FIRST_ORDER}) = 1
), {_MERGED}
SELECT {_MIGRATED}, aftershock_risk_score, _updated_at, coalesce(magnitude BETWEEN 0 AND 10, true) AS in_range
FROM merged"""

QUAKES_SCD2_MERGE = _scd2_merge_sql(may_open="true")

QUAKES_SCD2_MERGE_FRESH_ONLY = _scd2_merge_sql(
    may_open="(staged.event_time < stored.event_time) IS NOT TRUE"
)

QUAKES_DETECT_CHANGES = f"""
WITH {_BRONZE}, {_HISTORY}
SELECT event_id, {_OLD_AND_NEW_COLUMNS}, {_changed_columns_sql("magnitude", "depth_km", "event_time")} AS changed_columns,
    coalesce(new.event_time < old.event_time, false) AS is_stale
FROM active AS old JOIN staged AS new USING (event_id) WHERE changed_columns <> ''"""

QUAKES_SILVER_RECONCILE = f"""
WITH {_HISTORY}
SELECT event_id,
    CASE WHEN old.event_id IS NULL THEN 'only_current'
         WHEN new.event_id IS NULL THEN 'only_history' ELSE 'differs' END AS finding,
    if(finding = 'differs', {_changed_columns_sql(*_FIELDS.split(", ")[1:])}, NULL) AS differing_columns,
    new.event_time AS current_event_time, old.event_time AS history_event_time
FROM active AS old FULL JOIN quake_current AS new USING (event_id) WHERE differing_columns IS DISTINCT FROM ''"""

QUAKES_QUARANTINE = f"""
SELECT arrival_id, event_id, magnitude, unauthorized_sensor_data, _rescued_data, _source_file,
    CASE WHEN _rescued_data IS NULL THEN 'unapproved'
         WHEN unauthorized_sensor_data IS NULL THEN 'rescued' ELSE 'rescued,unapproved' END AS broken_rules,
    'Contract Violation: Type corruption or unapproved schema attributes detected' AS _quarantine_reason,
    {_CLOCK} AS _quarantined_at
FROM quake_bronze WHERE _rescued_data IS NOT NULL OR unauthorized_sensor_data IS NOT NULL"""

QUAKES_QUARANTINE_REPLAY = f"""
WITH quarantined AS (
    SELECT DISTINCT *, {json_object("_rescued_data")} AS doc FROM quake_bronze
    WHERE _rescued_data IS NOT NULL OR unauthorized_sensor_data IS NOT NULL
),
judged AS (
    SELECT *, {plain_decimal(json_string("magnitude"))} AS read_magnitude,
        {plain_decimal(json_string("depth_km"))} AS read_depth,
        list_count([read_magnitude, read_depth]) AS readable,
        CASE WHEN unauthorized_sensor_data IS NOT NULL THEN 'unapproved'
             WHEN event_id IS NULL OR readable = 0 OR readable < len(json_keys(doc)) THEN 'unrepairable'
             WHEN coalesce(read_magnitude, magnitude) NOT BETWEEN 0 AND 10 THEN 'out_of_range'
             ELSE 'repaired' END AS outcome,
        outcome IN ('out_of_range', 'repaired') AS replaces
    FROM quarantined
)
SELECT arrival_id, event_id, outcome, coalesce(if(replaces, read_magnitude, NULL), magnitude) AS magnitude,
    coalesce(if(replaces, read_depth, NULL), depth_km) AS depth_km
FROM judged"""

QUAKES_CONSTRAINED_APPEND = """
SELECT _source_file, count(*) AS row_count, count(*) FILTER (magnitude NOT BETWEEN 0 AND 10) AS violating_rows,
    min(arrival_id) FILTER (magnitude NOT BETWEEN 0 AND 10) AS first_violation, violating_rows = 0 AS accepted,
    if(accepted, row_count, 0) AS stored_rows
FROM quake_bronze GROUP BY _source_file"""

QUAKES_MIGRATE_COLUMNS = f"""
SELECT {_MIGRATED}, {utc("_ingested_at")} AS _ingested_at, _source_file, {utc("_updated_at")} AS _updated_at
FROM quake_current"""

QUAKES_LOAD_HISTORY = f"""
WITH {_LOADS},
loads AS (SELECT load_day, count(*) AS source_rows FROM bronze GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY load_day) AS INT) AS version_no, load_day, 'MERGE' AS operation, source_rows,
    count(*) FILTER (action = 'inserted') AS inserted_rows, count(*) FILTER (action = 'updated') AS updated_rows,
    count(*) FILTER (action = 'skipped') AS skipped_rows,
    (SELECT count(DISTINCT event_id) FROM offers WHERE offers.load_day <= loads.load_day) AS table_rows
FROM loads LEFT JOIN actions USING (load_day) GROUP BY load_day, source_rows"""

QUAKES_RESTORE_VERSION = f"""
WITH {_LOADS},
states AS (
    SELECT event_id, arg_max(state, load_day) AS newest,
        arg_max(state, load_day) FILTER (load_day < '2026-03-07') AS restored
    FROM (SELECT *, struct_pack(magnitude, place, event_time, depth_km, _source_file) AS state FROM actions)
    WHERE action <> 'skipped' GROUP BY event_id HAVING min(load_day) < '2026-03-07'
)
SELECT event_id, restored.*, restored IS DISTINCT FROM newest AS rolled_back FROM states"""

VERSION_EXPIRY = f"""
WITH {_BRONZE}
SELECT load_day, CAST(sum(count(*)) OVER (ORDER BY load_day) AS BIGINT) AS row_count,
    CAST(lead(load_day) OVER (ORDER BY load_day) AS TIMESTAMP) AS superseded_at,
    coalesce(superseded_at < {_CLOCK} - INTERVAL 7 DAYS, false) AS expired
FROM bronze GROUP BY load_day"""

LOAD_CONTENTS = f"""
WITH {_BRONZE}
SELECT load_day, count(*) AS row_count, count(DISTINCT arrival_id) AS distinct_arrivals,
    count(_rescued_data) AS rescued_rows, CAST(0 AS BIGINT) AS changed_rows
FROM bronze GROUP BY load_day"""

EXACT_DISTINCT_EVENTS = f"""
WITH {_BRONZE}
SELECT load_day, count(*) AS row_count, count(DISTINCT event_id) AS events,
    (SELECT count(DISTINCT event_id) FROM bronze AS earlier WHERE earlier.load_day <= bronze.load_day) AS events_to_date
FROM bronze GROUP BY load_day"""

CURRENT_EVENTS = (
    f"SELECT {_FIELDS}, {utc('_updated_at')} AS _updated_at FROM quake_current"
)

REVISED_MEASUREMENTS = """
SELECT event_id, event_time + 3600000 AS event_time, if(adjusted, magnitude + 0.5, magnitude) AS magnitude,
    if(adjusted, depth_km + 2.1, depth_km) AS depth_km, adjusted
FROM (SELECT *, event_id = min(event_id) OVER () AS adjusted FROM quake_current)"""

QUAKES_CLUSTERED_READS = """
SELECT 'by_key' AS read_name, arrival_id, event_id, event_time, magnitude FROM quake_bronze
WHERE event_id = (SELECT min(event_id) FROM quake_bronze)
UNION ALL SELECT 'by_time', arrival_id, event_id, event_time, magnitude FROM quake_bronze
WHERE event_time >= epoch_ms(TIMESTAMP '2026-03-01') AND event_time < epoch_ms(TIMESTAMP '2026-03-04')"""

QUAKES_HISTORY_AS_OF = f"""
WITH {_HISTORY} SELECT {_FIELDS}, valid_from, valid_to FROM ({_history_as_of_sql("TIMESTAMP '2026-02-16 03:00:00'")})"""

QUAKES_CHANGE_FEED = f"""
WITH {_HISTORY}
SELECT event_id,
    CASE WHEN old.event_id IS NULL THEN 'insert'
         WHEN new.event_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    {_OLD_AND_NEW_COLUMNS}
FROM ({_history_as_of_sql("TIMESTAMP '2026-02-10'")}) AS old
FULL JOIN ({_history_as_of_sql("TIMESTAMP '2026-02-25'")}) AS new USING (event_id)
WHERE old.tracked IS DISTINCT FROM new.tracked"""

QUAKES_HISTORY_AUDIT = f"""
WITH {_HISTORY},
neighbours AS (
    SELECT *, lead(valid_from) OVER event AS next_from, lead(tracked) OVER event AS next_tracked
    FROM history WINDOW event AS (PARTITION BY event_id ORDER BY valid_from)
)
SELECT event_id, count(*) AS version_count, count(*) FILTER (is_current) AS current_rows,
    count(next_from) FILTER (valid_to IS NULL OR valid_to > next_from) AS overlap_count,
    count(*) FILTER (valid_to < next_from) AS gap_count,
    count(*) FILTER (tracked IS NOT DISTINCT FROM next_tracked) AS unchanged_count,
    count(*) FILTER (valid_to <= valid_from) AS empty_count,
    count(*) FILTER (is_current <> (valid_to IS NULL)) AS flag_errors
FROM neighbours GROUP BY event_id
HAVING current_rows <> 1 OR overlap_count + gap_count + unchanged_count + empty_count + flag_errors > 0"""

QUAKES_HISTORY_REPAIR = f"""
WITH {_HISTORY},
openers AS (
    SELECT *, row_number() OVER ordered AS position, count(*) OVER event AS versions,
        arg_max_null(valid_to, valid_from) OVER event AS last_end
    FROM history WINDOW event AS (PARTITION BY event_id), ordered AS (PARTITION BY event_id ORDER BY valid_from)
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER ordered
)
SELECT {_FIELDS}, valid_from, coalesce(lead(valid_from) OVER ordered, last_end) AS valid_to,
    coalesce(lead(valid_from) OVER ordered, last_end) IS NULL AS is_current,
    coalesce(lead(position) OVER ordered, versions + 1) - position AS merged_rows
FROM openers WINDOW ordered AS (PARTITION BY event_id ORDER BY valid_from)"""

QUAKES_HISTORY_REBUILD = f"""
WITH {_BRONZE},
daily AS (
    SELECT clean.*, CAST(day AS TIMESTAMP) AS valid_from
    FROM clean JOIN (SELECT DISTINCT event_id, load_day AS day FROM clean) USING (event_id) WHERE load_day <= day
    QUALIFY row_number() OVER (PARTITION BY event_id, day ORDER BY {_LATEST_FIRST_ORDER}) = 1
),
openers AS (
    SELECT * FROM daily QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY event_id ORDER BY valid_from)
)
SELECT event_id, CAST(row_number() OVER event AS INT) AS version_no, magnitude, depth_km, event_time, place, valid_from,
    lead(valid_from) OVER event AS valid_to, valid_to IS NULL AS is_current
FROM openers WINDOW event AS (PARTITION BY event_id ORDER BY valid_from)"""

QUAKES_POINT_IN_TIME_LOOKUP = f"""
WITH {_FEATURES}, {_HISTORY}
SELECT request_id, feature_no, features.event_id, features.magnitude AS fetched_magnitude, valid_from,
    history.magnitude AS stored_magnitude
FROM features LEFT JOIN history
    ON features.event_id = history.event_id AND valid_from <= fetched_at AND coalesce(valid_to, 'infinity') > fetched_at
WHERE features.event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id, feature_no ORDER BY valid_from DESC) = 1"""

QUAKES_DAILY_SNAPSHOTS = f"""
WITH {_HISTORY},
days AS (SELECT unnest(generate_series(TIMESTAMP '2026-02-01', TIMESTAMP '2026-03-01', INTERVAL 1 DAY)) AS day),
states AS (
    SELECT day, event_id, if(magnitude BETWEEN 0 AND 10, magnitude, NULL) AS plausible
    FROM days JOIN history ON valid_from <= day AND coalesce(valid_to, 'infinity') > day
    QUALIFY valid_from = max(valid_from) OVER (PARTITION BY day, event_id)
)
SELECT CAST(day AS DATE) AS snapshot_day, count(event_id) AS event_count,
    count(*) FILTER (plausible >= 5) AS strong_count,
    avg(plausible) AS avg_magnitude, max(plausible) AS max_magnitude
FROM days LEFT JOIN states USING (day) GROUP BY day"""

QUAKES_STREAM_UPSERT = f"""
WITH {_BRONZE}
SELECT {_FIELDS}, aftershock_risk_score, arrival_id, count(*) OVER (PARTITION BY event_id) AS report_count FROM clean
WHERE event_time IS NOT NULL AND unauthorized_sensor_data IS NULL AND coalesce(magnitude BETWEEN 0 AND 10, true)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {_LATEST_FIRST_ORDER}) = 1"""

QUAKES_STREAM_HISTORY = f"""
WITH {_BRONZE},
counted AS (
    SELECT *, struct_pack(magnitude, depth_km) AS measured FROM clean WHERE event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id, event_time ORDER BY arrival_id DESC) = 1
),
openers AS (
    SELECT * FROM counted
    QUALIFY measured IS DISTINCT FROM lag(measured) OVER (PARTITION BY event_id ORDER BY event_time)
)
SELECT event_id, event_time AS from_time, lead(event_time) OVER (PARTITION BY event_id ORDER BY event_time) AS to_time,
    to_time IS NULL AS is_current, magnitude, depth_km
FROM openers"""

QUAKES_LAYER_CHECKS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT [event_id]) AS distinct_keys,
    row_count = distinct_keys AS keys_unique, min(event_id) AS smallest_key,
    count(*) FILTER (magnitude NOT BETWEEN 0 AND 10) AS out_of_range_rows,
    {rescued} AS rescued_rows, {active} AS active_rows, {expired} AS expired_rows
FROM {table}"""
    for table, rescued, active, expired in (
        ("quake_bronze", "count(_rescued_data)", "NULL", "NULL"),
        ("quake_current", "NULL", "NULL", "NULL"),
        (
            "quake_history",
            "NULL",
            "count(*) FILTER (is_current)",
            "count(*) FILTER (NOT is_current)",
        ),
    )
)

QUAKES_QUALITY_BY_LOAD = f"""
WITH {_BRONZE},
timeliness AS (
    SELECT load_day, count(DISTINCT event_id) FILTER (earlier_rows = 0) AS new_events,
        count(*) FILTER (event_time < known_time) AS late_rows
    FROM (
        SELECT *, count(*) OVER earlier AS earlier_rows, max(event_time) OVER earlier AS known_time FROM clean
        WINDOW earlier AS (PARTITION BY event_id ORDER BY load_day GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ) GROUP BY load_day
)
SELECT load_day, count(*) AS row_count, count(*) - count(DISTINCT arrival_id) AS repeated_rows,
    count(*) - count(event_id) AS null_key_rows, count(_rescued_data) AS rescued_rows,
    count(unauthorized_sensor_data) AS unapproved_rows,
    count(*) FILTER (magnitude NOT BETWEEN 0 AND 10) AS out_of_range_rows,
    count(event_id) FILTER (_rescued_data IS NULL) AS clean_rows,
    coalesce(max(new_events), 0) AS new_events, coalesce(max(late_rows), 0) AS late_rows
FROM bronze LEFT JOIN timeliness USING (load_day) GROUP BY load_day"""

QUAKES_RESCUED_FIELDS = f"""
WITH {_BRONZE}
SELECT load_day, field_name, count(*) AS rescued_values, count(DISTINCT _source_file) AS source_files,
    min(item ->> '$') AS example
FROM (
    SELECT *, unnest(json_keys(doc)) AS field_name, unnest(json_extract(doc, '$.*')) AS item
    FROM (SELECT *, {json_object("_rescued_data")} AS doc FROM bronze)
) GROUP BY ALL"""

QUAKES_SOURCE_LINEAGE = f"""
WITH {_BRONZE}
SELECT _source_file, count(*) AS row_count, count(coalesce(_rescued_data, unauthorized_sensor_data)) AS violating_rows,
    (SELECT count(*) FROM staged WHERE staged._source_file = bronze._source_file) AS staged_events
FROM bronze GROUP BY _source_file"""

QUAKES_COLUMN_PROFILE = f"""
WITH {_BRONZE},
cells AS (
    SELECT load_day, unnest(['magnitude', 'longitude', 'latitude', 'depth_km', 'aftershock_risk_score']) AS column_name,
        unnest([magnitude, longitude, latitude, depth_km, aftershock_risk_score]) AS cell
    FROM bronze
)
SELECT load_day, column_name, count(*) - count(value) AS missing_count, count(value) AS value_count,
    count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    median(value) AS median_value
FROM (SELECT *, if(isfinite(cell), cell, NULL) AS value FROM cells) GROUP BY ALL"""

QUAKES_REGION_ROLLUP = f"""
WITH {_BRONZE},
events AS (
    SELECT *, coalesce(nullif(trim(string_split(place, ',')[-1], ' '), ''), 'unknown') AS region_name,
        CAST(floor(magnitude) AS INT) AS band
    FROM staged WHERE magnitude BETWEEN 0 AND 10
)
SELECT CASE grouping(region_name, band) WHEN 0 THEN 'band' WHEN 1 THEN 'region' ELSE 'total' END AS grain, region_name,
    band,
    count(*) AS event_count, count(*) FILTER (tsunami_flag = 1) AS tsunami_count,
    avg(magnitude) AS avg_magnitude, max(magnitude) AS max_magnitude
FROM events GROUP BY ROLLUP (region_name, band)"""

QUAKES_STRONGEST_PER_CELL = f"""
WITH {_BRONZE}
SELECT CAST(floor(latitude / 10) * 10 AS INT) AS cell_lat, CAST(floor(longitude / 10) * 10 AS INT) AS cell_lon,
    CAST(row_number() OVER (PARTITION BY cell_lat, cell_lon ORDER BY magnitude DESC, event_id) AS INT) AS rank_no,
    event_id, magnitude, count(*) OVER (PARTITION BY cell_lat, cell_lon) AS cell_events
FROM staged WHERE magnitude BETWEEN 0 AND 10 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
QUALIFY rank_no <= 3"""

QUAKES_TWIN_REPORTS = f"""
WITH {_BRONZE}, {_nearby_pairs_sql(km=50, milliseconds=60_000)}
SELECT * FROM close_pairs WHERE first_event_id < second_event_id"""

QUAKES_SEQUENCE_CLUSTERS = f"""
WITH RECURSIVE {_BRONZE}, {_nearby_pairs_sql(km=25, milliseconds=86_400_000)},
links AS MATERIALIZED (SELECT first_event_id, second_event_id FROM close_pairs),
reached AS (
    SELECT first_event_id AS origin, first_event_id AS event_id FROM links
    GROUP BY first_event_id HAVING first_event_id = min(second_event_id)
    UNION SELECT origin, second_event_id
    FROM reached JOIN links ON event_id = first_event_id AND origin < second_event_id
),
members AS (
    SELECT event_id, magnitude, min(origin) AS sequence_id FROM reached JOIN epicentres USING (event_id) GROUP BY ALL
),
sequences AS (
    SELECT sequence_id, count(*) AS sequence_size,
        first(event_id ORDER BY magnitude DESC, event_id) FILTER (magnitude BETWEEN 0 AND 10) AS main_event_id
    FROM members GROUP BY sequence_id
)
SELECT event_id, sequence_id, sequence_size, main_event_id FROM members JOIN sequences USING (sequence_id)"""
