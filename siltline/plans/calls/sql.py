"""DuckDB reference SQL for the API call health report."""

from siltline.plans.sql_parts import utc_day

API_CALL_HEALTH = f"""
WITH calls AS (
    SELECT 'quote' AS source_name, fetched_at, http_status, json_type(TRY_CAST(body AS JSON)) = 'OBJECT' AS shaped
    FROM quote_responses
    UNION ALL
    SELECT 'news', fetched_at, http_status, json_type(TRY_CAST(body AS JSON)) = 'ARRAY' FROM news_responses
    UNION ALL
    SELECT 'quake', fetched_at, http_status, json_type(TRY_CAST(body AS JSON), '$.features') = 'ARRAY'
    FROM quake_responses
    UNION ALL
    SELECT 'directory', fetched_at, http_status, json_type(TRY_CAST(body AS JSON)) = 'ARRAY' FROM directory_responses
)
SELECT source_name, {utc_day("fetched_at")} AS call_day, count(*) AS call_count,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (http_status NOT IN (200, 429)) AS other_failures,
    count(*) FILTER (http_status = 200 AND shaped) AS usable,
    count(*) FILTER (http_status = 200 AND shaped IS NOT TRUE) AS unusable
FROM calls GROUP BY ALL"""
