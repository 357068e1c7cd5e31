"""DuckDB reference SQL for the expected results of the market queries."""

from siltline.plans.news.sql import NEWS_DOCUMENTS
from siltline.plans.sql_parts import split_distinct_csv, json_integer, utc
from siltline.plans.ticks.sql import TICKS

_MENTIONS = f"""{NEWS_DOCUMENTS},
landings AS (
    SELECT doc ->> 'id' AS article_id, make_timestamp({json_integer("datetime")} * 1000000) AS published_at,
        {split_distinct_csv("doc ->> 'related'")} AS symbols,
        row_number() OVER (PARTITION BY article_id ORDER BY modified_at, file_name) = 1 AS is_first
    FROM documents WHERE article_id IS NOT NULL
),
mentions AS (
    SELECT article_id, unnest(symbols) AS symbol, published_at, is_first FROM landings WHERE published_at IS NOT NULL
)"""

SYMBOLS_PER_ARTICLE = f"WITH {_MENTIONS} SELECT symbols FROM landings WHERE is_first AND symbols IS NOT NULL"

MARKET_BRONZE_WORKFLOW = f"""
WITH arrivals AS (
    SELECT 'news' AS stream_name, {utc("modified_at")} AS arrived_at FROM news_files
    WHERE regexp_matches(file_text, '\\S')
    UNION ALL SELECT 'ticks', {utc("enqueued_at")} FROM tick_messages
),
stored AS (SELECT *, if(arrived_at < TIMESTAMP '2026-03-05', 1, 2) AS run_no FROM arrivals),
runs AS (SELECT run_no, unnest(['news', 'ticks']) AS stream_name FROM (SELECT unnest([1, 2, 3]) AS run_no))
SELECT run_no, stream_name, count(arrived_at) AS added_rows,
    CAST(sum(added_rows) OVER (PARTITION BY stream_name ORDER BY run_no) AS BIGINT) AS total_rows
FROM runs LEFT JOIN stored USING (run_no, stream_name) GROUP BY run_no, stream_name"""

MARKET_DAILY_OVERVIEW = f"""
WITH {TICKS}, {_MENTIONS},
days AS (
    SELECT symbol, CAST(event_timestamp AS DATE) AS trade_day, count(*) AS tick_count, min(current_price) AS min_price,
        max(current_price) AS max_price, arg_max(current_price, tick_no) AS close_price
    FROM ticks GROUP BY ALL
),
coverage AS (
    SELECT symbol, CAST(published_at AS DATE) AS trade_day, count(*) AS articles FROM mentions
    WHERE is_first GROUP BY ALL
)
SELECT days.*, close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_day) AS close_ratio,
    coalesce(articles, 0) AS article_count
FROM days LEFT JOIN coverage USING (symbol, trade_day)"""

NEWS_PRICE_REACTION = f"""
WITH {TICKS}, {_MENTIONS},
prices AS (SELECT symbol, event_timestamp, arg_max(current_price, tick_no) AS price FROM ticks GROUP BY ALL)
SELECT article_id, mention.symbol, published_at, earlier.price AS price_before, later.price AS price_after,
    later.price / earlier.price AS price_ratio
FROM (SELECT * FROM mentions WHERE is_first) AS mention
ASOF LEFT JOIN prices AS earlier ON mention.symbol = earlier.symbol AND published_at >= earlier.event_timestamp
ASOF LEFT JOIN prices AS later
    ON mention.symbol = later.symbol AND published_at + INTERVAL 30 MINUTES >= later.event_timestamp"""

NEWS_TICKS_STREAM_JOIN = f"""
WITH {TICKS}, {_MENTIONS},
trading AS (
    SELECT symbol, bar_start, count(*) AS tick_count, min(current_price) AS min_price, max(current_price) AS max_price
    FROM ticks GROUP BY ALL
)
SELECT DISTINCT article_id, symbol, published_at, tick_count, min_price, max_price
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTES, published_at) AS bar_start FROM mentions)
JOIN trading USING (symbol, bar_start)"""

MARKET_SYMBOL_RISK = f"""
WITH {TICKS},
closes AS (SELECT symbol, bar_start, arg_max(current_price, tick_no) AS price FROM ticks GROUP BY ALL),
changes AS (
    SELECT later.symbol, later.bar_start, try(ln(later.price / earlier.price)) AS own
    FROM closes AS later JOIN closes AS earlier
        ON later.symbol = earlier.symbol AND later.bar_start = earlier.bar_start + INTERVAL 15 MINUTES
),
paired AS (SELECT *, avg(own) OVER (PARTITION BY bar_start) AS market FROM changes WHERE own BETWEEN -0.2 AND 0.2)
SELECT symbol, count(*) AS return_count, stddev_samp(own) AS volatility,
    if(least(volatility, stddev_samp(market)) >= 1e-9, regr_slope(own, market), NULL) AS beta,
    if(least(volatility, stddev_samp(market)) >= 1e-9, corr(own, market), NULL) AS correlation
FROM paired GROUP BY symbol HAVING count(*) >= 2"""
