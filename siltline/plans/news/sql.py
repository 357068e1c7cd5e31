"""DuckDB reference SQL for the expected results of the news queries."""

from siltline.plans.sql_parts import (
    split_distinct_csv,
    json_integer,
    json_object,
    response_objects,
    utc,
    utc_day,
)

NEWS_DOCUMENTS = (
    f"documents AS (SELECT *, {json_object('file_text')} AS doc FROM news_files)"
)

_ARRIVALS = f"""
arrivals AS (
    SELECT *, doc ->> 'id' AS article_id,
        if(feed = 'general', 'general_market', 'nasdaq100_company') AS _schema_phase,
        if(feed = 'general', NULL, 'NASDAQ-100') AS index_tracker,
        row_number() OVER (ORDER BY feed <> 'general', request_id, element_no) AS arrival_no
    FROM ({response_objects("news_responses")}) WHERE article_id IS NOT NULL
)"""

_DEDUPLICATED_ARRIVALS = f"""{_ARRIVALS},
winners AS (
    SELECT *, row_number() OVER (ORDER BY arrival_no) - 1 AS _landing_batch_id FROM (
        SELECT *, count(*) OVER (PARTITION BY article_id) AS copies FROM arrivals
        QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY article_id)
    )
)"""

NEWS_LAND_ARTICLES = f"""
WITH {_DEDUPLICATED_ARRIVALS}
SELECT article_id, doc ->> 'category' AS category, doc ->> 'headline' AS headline, doc ->> 'related' AS related,
    _schema_phase, index_tracker, _landing_batch_id, printf('news_article_%04d.json', _landing_batch_id) AS article_name
FROM winners"""

NEWS_FIRST_THOUSAND = f"""
WITH {_DEDUPLICATED_ARRIVALS}
SELECT _landing_batch_id, article_id, request_id, feed, element_no, doc ->> 'headline' AS headline
FROM winners WHERE _landing_batch_id < 1000"""

NEWS_UNSEEN_ARTICLES = f"""
WITH {_DEDUPLICATED_ARRIVALS}, {NEWS_DOCUMENTS}
SELECT article_id, request_id, feed, doc ->> 'headline' AS headline, copies AS arrivals
FROM winners ANTI JOIN (SELECT doc ->> 'id' AS article_id FROM documents) USING (article_id)"""

NEWS_FEEDS_TO_BRONZE = f"""
WITH {_ARRIVALS},
winners AS (
    SELECT *, if({utc("fetched_at")} < TIMESTAMP '2026-03-04', 1, 2) AS run_no FROM arrivals
    QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY run_no, article_id)
)
SELECT run_no, _schema_phase, count(*) AS article_count, count(index_tracker) AS tracked_count,
    min(number) AS first_number, max(number) AS last_number
FROM (SELECT *, row_number() OVER (PARTITION BY run_no ORDER BY arrival_no) - 1 AS number FROM winners) GROUP BY ALL"""

NEWS_BRONZE_INGEST = f"""
WITH {NEWS_DOCUMENTS}
SELECT file_name, doc ->> 'id' AS article_id, doc ->> 'category' AS category, doc ->> 'headline' AS headline,
    doc ->> 'related' AS related, doc ->> '_schema_phase' AS _schema_phase, doc ->> 'index_tracker' AS index_tracker,
    doc ->> '_landing_batch_id' AS _landing_batch_id, doc ->> 'sentiment' AS sentiment,
    doc ->> 'paywalled' AS paywalled,
    doc IS NULL AS is_corrupt
FROM documents WHERE regexp_matches(file_text, '\\S')"""

NEWS_MEDALLION = f"""
WITH {_DEDUPLICATED_ARRIVALS}, {NEWS_DOCUMENTS},
landed AS (
    SELECT doc, 1 AS run_no, doc ->> '_schema_phase' AS _schema_phase, modified_at, file_name FROM documents
    UNION ALL BY NAME SELECT doc, 2 AS run_no, _schema_phase FROM winners
),
articles AS (SELECT *, doc ->> 'id' AS article_id, doc ->> 'datetime' AS written FROM landed)
SELECT article_id, run_no, count(*) OVER (PARTITION BY article_id) AS landings, doc ->> 'headline' AS headline,
    doc ->> 'category' AS category, _schema_phase,
    make_timestamp(TRY_CAST(regexp_extract(written, '^[0-9]{{1,11}}$') AS BIGINT) * 1000000) AS published_at,
    nullif(array_to_string(list_sort({split_distinct_csv("doc ->> 'related'")}), ','), '') AS symbols
FROM articles WHERE article_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY run_no DESC, modified_at DESC, file_name DESC) = 1"""

NEWS_PHASE_COUNTS = f"""
WITH {NEWS_DOCUMENTS}
SELECT doc ->> '_schema_phase' AS _schema_phase, count(*) AS row_count, count(DISTINCT doc ->> 'id') AS distinct_ids,
    count(doc ->> 'index_tracker') AS tracked_count, count(nullif(doc ->> 'related', '')) AS related_count
FROM documents WHERE doc IS NOT NULL GROUP BY ALL"""

NEWS_SCHEMA_EVOLUTION = f"""
WITH {NEWS_DOCUMENTS},
dated AS (SELECT doc, {utc_day("modified_at")} AS day FROM documents WHERE doc IS NOT NULL),
fields AS (
    SELECT key AS field_name, min(day) AS first_day, count(*) FILTER (type <> 'NULL') AS filled_rows
    FROM dated, json_each(doc) GROUP BY key
)
SELECT field_name, first_day, CAST(dense_rank() OVER (ORDER BY first_day) AS INT) AS schema_version,
    CAST(row_number() OVER (ORDER BY first_day, field_name) AS INT) AS column_no, filled_rows,
    (SELECT count(*) FROM dated WHERE day < first_day) AS earlier_rows
FROM fields"""

LABELLED_ARTICLES = f"""
WITH {NEWS_DOCUMENTS},
articles AS (
    SELECT doc, doc ->> 'id' AS article_id, nullif(doc ->> 'category', '') AS actual_category,
        {json_integer("datetime")} < epoch(TIMESTAMP '2026-03-05') AS is_early
    FROM documents WHERE article_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY modified_at, file_name) = 1
)
SELECT article_id, actual_category IS NOT NULL AND is_early IS TRUE AS is_training, actual_category,
    concat_ws(' ', doc ->> 'headline', doc ->> 'summary') AS text
FROM articles"""
