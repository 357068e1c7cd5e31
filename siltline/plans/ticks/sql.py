"""Reference DuckDB SQL defining the expected results of the tick queries."""

from siltline.plans.sql_parts import (
    json_number,
    json_object,
    json_string,
    plain_decimal,
    utc,
)

_DATETIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"

TICKS = f"""
messages AS (
    SELECT msg_partition, msg_offset, msg_value, doc, {utc("enqueued_at")} AS enqueued_at,
        {json_string("symbol")} AS symbol, {json_number("current_price")} AS current_price,
        {json_number("high_price")} AS high_price, {json_number("low_price")} AS low_price,
        {json_number("open_price")} AS open_price, {json_number("previous_close")} AS previous_close,
        doc ->> 'event_timestamp' AS written,
        CASE WHEN regexp_full_match(written, '{_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}') THEN written
             WHEN regexp_full_match(written, '{_DATETIME_PATTERN}') THEN written || 'Z' END AS zoned,
        {utc("TRY_CAST(zoned AS TIMESTAMPTZ)")} AS event_timestamp
    FROM (SELECT *, {json_object("try(decode(msg_value))")} AS doc FROM tick_messages)
),
ticks AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, event_timestamp) AS bar_start,
        row_number() OVER (ORDER BY event_timestamp, msg_partition, msg_offset) AS tick_no
    FROM messages WHERE symbol IS NOT NULL AND current_price > 0 AND event_timestamp IS NOT NULL
)"""


def _quote_price_sql(field: str) -> str:
    return f"coalesce({json_number(field)}, {plain_decimal(json_string(field))}, 0)"


_QUOTES = f"""
quotes AS (
    SELECT request_id, symbol, {_quote_price_sql("c")} AS current_price, {_quote_price_sql("h")} AS high_price,
        {_quote_price_sql("l")} AS low_price, {_quote_price_sql("o")} AS open_price, {_quote_price_sql("pc")} AS previous_close,
        {utc("fetched_at")} AS event_at
    FROM (SELECT *, {json_object("body")} AS doc FROM quote_responses WHERE http_status = 200) WHERE doc IS NOT NULL
)"""

PUBLISHED_QUOTE_VALUES = f"""
WITH {_QUOTES}
SELECT * EXCLUDE (event_at), strftime(event_at, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS event_timestamp FROM quotes"""

QUOTES_TO_BRONZE = f"""
WITH {_QUOTES}
SELECT symbol, count(*) AS total_ticks, count(*) FILTER (current_price = 0) AS zero_price_ticks,
    min(event_at) AS first_event_at, max(event_at) AS last_event_at,
    min(current_price) AS min_price, max(current_price) AS max_price
FROM quotes GROUP BY symbol"""

TICKS_BRONZE_INGEST = f"""
WITH {TICKS}
SELECT msg_partition, msg_offset, doc ->> 'symbol' AS symbol, current_price, high_price, low_price, open_price,
    previous_close, event_timestamp, enqueued_at
FROM messages"""

TICKS_RESTART_RECOVERY = """
SELECT msg_partition, count(*) AS row_count, count(DISTINCT msg_offset) AS distinct_offsets,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, CAST(0 AS BIGINT) AS added_by_last_start
FROM tick_messages GROUP BY msg_partition"""

TICKS_NEWEST_FIRST = f"""
WITH {TICKS}
SELECT row_number() OVER (ORDER BY enqueued_at DESC, msg_partition, msg_offset DESC) AS row_no,
    msg_partition, msg_offset, enqueued_at, symbol, current_price, count(*) OVER () AS total_ticks
FROM messages ORDER BY row_no"""

TICKS_PRICE_HISTORY = f"""
WITH {TICKS},
kept AS (SELECT * FROM ticks QUALIFY tick_no = max(tick_no) OVER (PARTITION BY symbol, event_timestamp)),
stretches AS (
    SELECT symbol, current_price AS price, min(event_timestamp) AS valid_from, count(*) AS tick_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY tick_no)
            - row_number() OVER (PARTITION BY symbol, current_price ORDER BY tick_no) AS stretch
        FROM kept
    ) GROUP BY symbol, current_price, stretch
)
SELECT symbol, valid_from, lead(valid_from) OVER (PARTITION BY symbol ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current, price, tick_count
FROM stretches"""

TICKS_OFFSET_AUDIT = """
SELECT msg_partition, count(*) AS message_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (gap > 0) AS gap_count, CAST(sum(gap) AS BIGINT) AS missing_offsets, max(gap) AS largest_gap,
    count(msg_value) FILTER (copy_no > 1) AS resent_count, count(*) - count(msg_value) AS null_values
FROM (
    SELECT *, coalesce(msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1,
        0) AS gap,
        row_number() OVER (PARTITION BY msg_value ORDER BY enqueued_at, msg_partition, msg_offset) AS copy_no
    FROM tick_messages
) GROUP BY msg_partition"""

TICKS_PRICE_OUTLIERS = f"""
WITH {TICKS}
SELECT msg_partition, msg_offset, symbol, event_timestamp, current_price,
    median(current_price) OVER recent AS median_price
FROM ticks WINDOW recent AS (PARTITION BY symbol ORDER BY tick_no ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 5 AND (current_price > 1.2 * median_price OR current_price < 0.8 * median_price)"""

TICKS_STREAM_BARS = f"""
WITH {TICKS}
SELECT symbol, bar_start, arg_min(current_price, tick_no) AS open_price, max(current_price) AS high_price,
    min(current_price) AS low_price, arg_max(current_price, tick_no) AS close_price, count(*) AS tick_count
FROM ticks GROUP BY ALL"""

TICKS_STREAM_LATEST_QUOTE = f"""
WITH {TICKS}
SELECT symbol, event_timestamp, current_price, previous_close, enqueued_at, count(*) OVER per_symbol AS tick_count
FROM ticks WINDOW per_symbol AS (PARTITION BY symbol) QUALIFY tick_no = max(tick_no) OVER per_symbol"""

TICKS_STREAM_SESSIONS = f"""
WITH {TICKS},
paused AS (
    SELECT *, lag(event_timestamp) OVER (PARTITION BY symbol ORDER BY tick_no) AS previous_at,
        event_timestamp > previous_at + INTERVAL 15 MINUTES AS resumes
    FROM ticks
)
SELECT symbol, min(event_timestamp) AS first_tick_at, max(event_timestamp) AS last_tick_at, count(*) AS tick_count
FROM (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY symbol ORDER BY tick_no) AS session_no FROM paused)
GROUP BY symbol, session_no"""

TICKS_STREAM_DEDUP = f"""
WITH {TICKS}
SELECT symbol, event_timestamp, current_price, msg_partition, msg_offset FROM ticks
QUALIFY tick_no = min(tick_no) OVER (PARTITION BY symbol, event_timestamp, current_price)"""

TICKS_STREAM_DEAD_LETTERS = f"""
WITH {TICKS}
SELECT msg_partition, msg_offset, enqueued_at,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
         WHEN doc IS NULL THEN 'not_json'
         WHEN coalesce(symbol, '') = '' THEN 'bad_symbol'
         WHEN coalesce(current_price, 0) <= 0 THEN 'bad_price'
         WHEN event_timestamp IS NULL THEN 'bad_time' END AS reason,
    octet_length(msg_value) AS value_bytes
FROM messages WHERE reason IS NOT NULL"""

TICKS_STREAM_LATE_CUTOFF = f"""
WITH {TICKS},
timed AS (SELECT *, bar_start + INTERVAL 25 MINUTES AS deadline, enqueued_at < deadline AS on_time FROM ticks)
SELECT symbol, bar_start, arg_min(current_price, tick_no) FILTER (on_time) AS open_price,
    max(current_price) FILTER (on_time) AS high_price, min(current_price) FILTER (on_time) AS low_price,
    arg_max(current_price, tick_no) FILTER (on_time) AS close_price, count(*) FILTER (on_time) AS tick_count,
    CASE WHEN tick_count = 0 THEN 'missed'
         WHEN max(deadline) <= (SELECT max(enqueued_at) FROM ticks) THEN 'final' ELSE 'open' END AS status,
    count(*) FILTER (NOT on_time) AS late_ticks
FROM timed GROUP BY symbol, bar_start"""

SORTED_HOURLY_DELAYS = f"""
WITH {TICKS}
SELECT date_trunc('hour', enqueued_at) AS hour_start,
    list_sort(list(epoch_us(enqueued_at) - epoch_us(event_timestamp))) AS delays
FROM ticks GROUP BY ALL"""

MESSAGES_PER_SYMBOL = f"""
WITH {TICKS} SELECT symbol, count(*) AS messages FROM messages WHERE symbol IS NOT NULL GROUP BY ALL"""
