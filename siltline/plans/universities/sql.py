"""DuckDB reference SQL defining the expected results of the university queries."""

from siltline.plans.sql_parts import (
    PLAIN_DECIMAL,
    csv_cell,
    csv_ctes,
    json_string,
    plain_decimal,
    response_objects,
)

_RANKINGS_CTE = f"""{csv_ctes("ranking_files")},
rankings AS (
    SELECT file_name, {csv_cell("Institution_Name")} AS institution_name, {csv_cell("Location")} AS location,
        {csv_cell("SIZE")} AS size, {csv_cell("RANK_2025")} AS rank_2025, {csv_cell("RANK_2024")} AS rank_2024,
        {csv_cell("Academic_Reputation_Score")} AS score
    FROM records
)"""

_DIRECTORY_CTE = f"""
directory AS (
    SELECT request_id, country, element_no AS entry_no, doc ->> 'name' AS institution_name_api,
        doc ->> '$.domains[0]' AS domain, doc ->> '$.web_pages[0]' AS web_page
    FROM ({response_objects("directory_responses")})
)"""

_HOME_COUNTRY_JOIN_CTE = f"""{_RANKINGS_CTE}, {_DIRECTORY_CTE},
pairs AS (
    SELECT * FROM rankings JOIN directory ON institution_name = institution_name_api
    WHERE location = 'Poland' AND country = 'Poland'
)"""

RANKINGS_LOAD = f"WITH {_RANKINGS_CTE} SELECT * EXCLUDE (score), {plain_decimal('score')} AS academic_score FROM rankings"

DIRECTORY_LOAD = f"WITH {_DIRECTORY_CTE} SELECT * EXCLUDE (country) FROM directory"

RANKINGS_DIRECTORY_JOIN = f"""
WITH {_HOME_COUNTRY_JOIN_CTE}
SELECT institution_name, rank_2025, rank_2024, size, {plain_decimal("score")} AS academic_score,
    institution_name_api, domain, web_page
FROM pairs"""

UNIVERSITY_SUMMARY = f"""
WITH {_HOME_COUNTRY_JOIN_CTE},
totals AS (
    SELECT size, count(*) AS university_count, sum(millionths) AS total, count(millionths) * 10000 AS per_cent
    FROM (SELECT size, CAST({plain_decimal("score", "DECIMAL(24, 6)")} * 1000000 AS HUGEINT) AS millionths FROM pairs)
    GROUP BY size
)
SELECT size, CAST(sign(total) * ((2 * abs(total) + per_cent) // (2 * per_cent)) AS DOUBLE) / 100 AS avg_academic_score,
    university_count
FROM totals"""

RANKINGS_INFER_TYPES = f"""
WITH {csv_ctes("ranking_files")},
named AS (SELECT file_name, unnest(list_distinct(header)) AS column_name FROM headers),
cells AS (
    SELECT file_name, column_name, nullif(cells[list_position(header, column_name)], '') AS text,
        regexp_full_match(text, '{PLAIN_DECIMAL}') AS is_numeric
    FROM named LEFT JOIN records USING (file_name) WHERE column_name <> ''
)
SELECT column_name, count(DISTINCT file_name) AS file_count, count(text) AS filled_count,
    count(*) FILTER (NOT is_numeric) AS non_numeric_count, min(text) FILTER (NOT is_numeric) AS first_non_numeric,
    CASE WHEN filled_count = 0 OR non_numeric_count > 0 THEN 'string'
         WHEN bool_and(regexp_full_match(text, '-?[0-9]{{1,18}}')) THEN 'long' ELSE 'double' END AS inferred_type
FROM cells GROUP BY column_name"""

RANKINGS_MOVERS = f"""
WITH {_RANKINGS_CTE},
digits AS (
    SELECT location, institution_name, regexp_extract(rank_2024, '[0-9]+') AS earlier,
        regexp_extract(rank_2025, '[0-9]+') AS later
    FROM rankings WHERE location IS NOT NULL AND institution_name IS NOT NULL
),
ranks AS (
    SELECT DISTINCT location, institution_name, TRY_CAST(earlier AS INT) AS rank_2024,
        TRY_CAST(later AS INT) AS rank_2025
    FROM digits WHERE length(earlier) BETWEEN 1 AND 9 AND length(later) BETWEEN 1 AND 9
)
SELECT location, CAST(row_number() OVER best_first AS INT) AS mover_no, institution_name, rank_2024, rank_2025,
    rank_2024 - rank_2025 AS places_gained
FROM ranks WHERE rank_2024 > rank_2025
WINDOW best_first AS (PARTITION BY location ORDER BY rank_2024 - rank_2025 DESC, rank_2025, institution_name)
QUALIFY mover_no <= 5"""

RANKINGS_NEAR_MATCH = f"""
WITH {_RANKINGS_CTE}, {_DIRECTORY_CTE},
listed AS (SELECT DISTINCT country AS location, institution_name_api AS name FROM directory WHERE name IS NOT NULL),
lost AS (
    SELECT location, institution_name AS name FROM rankings WHERE location IS NOT NULL AND name IS NOT NULL
    EXCEPT SELECT * FROM listed
),
letters AS (
    SELECT name, string_split(lower(trim(name, ' ')), '') AS letters
    FROM (SELECT name FROM lost UNION SELECT name FROM listed)
),
-- DuckDB measures edits in bytes, so each distinct code point is first replaced with a one-byte character.
alphabet AS (SELECT list(DISTINCT letter) AS alphabet FROM (SELECT unnest(letters) AS letter FROM letters)),
coded AS (
    SELECT name,
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters IF letter <> ''], '') AS code
    FROM letters, alphabet
),
closest AS (
    SELECT location, probe.name, candidate.name AS matched_name,
        CAST(levenshtein(probe.code, candidate.code) AS INT) AS edit_distance
    FROM (SELECT * FROM lost JOIN coded USING (name)) AS probe
    JOIN (SELECT * FROM listed JOIN coded USING (name)) AS candidate USING (location)
    WHERE edit_distance <= 2
    QUALIFY row_number() OVER (PARTITION BY location, probe.name ORDER BY edit_distance, matched_name) = 1
)
SELECT location, name AS institution_name, matched_name, edit_distance
FROM lost LEFT JOIN closest USING (location, name)"""

DIRECTORY_ENTITY_GROUPS = f"""
WITH RECURSIVE entries AS (
    SELECT {json_string("name")} AS name, json_extract(doc, '$.domains[*]') AS domains
    FROM ({response_objects("directory_responses")}) WHERE name IS NOT NULL
),
holdings AS (
    SELECT DISTINCT name, lower(trim(item ->> '$', ' ')) AS domain
    FROM (SELECT name, unnest(domains) AS item FROM entries)
    WHERE json_type(item) = 'VARCHAR' AND domain <> ''
),
links AS (SELECT DISTINCT a.name AS one, b.name AS other FROM holdings AS a JOIN holdings AS b USING (domain)),
reached AS (
    SELECT name, name AS member FROM entries
    UNION SELECT name, other FROM reached JOIN links ON member = one
),
grouped AS (SELECT name, min(member) AS group_name FROM reached GROUP BY name),
sizes AS (
    SELECT group_name, count(DISTINCT name) AS group_size, count(DISTINCT domain) AS domain_count
    FROM grouped LEFT JOIN holdings USING (name) GROUP BY group_name
)
SELECT name AS institution_name, group_name, group_size, domain_count FROM grouped JOIN sizes USING (group_name)"""
