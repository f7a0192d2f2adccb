"""Reference SQL (DuckDB) for the jobs in :mod:`loomkit.plans.phones`."""

from loomkit.plans.traffic_sql import PARSED_CTE

PHONE_SESSIONS_SQL = PARSED_CTE + """
, timed AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY phone ORDER BY event_time) > INTERVAL 30 MINUTE AS apart
    FROM valid WHERE event_time IS NOT NULL
), numbered AS (
    SELECT *, sum(CASE WHEN apart THEN 1 ELSE 0 END) OVER (PARTITION BY phone ORDER BY event_time) AS session FROM timed
)
SELECT phone, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS n_lines,
       CAST(sum(up_flow) AS DECIMAL(38, 0)) AS up_flow, CAST(sum(down_flow) AS DECIMAL(38, 0)) AS down_flow
FROM numbered GROUP BY phone, session
"""

#: The exact numbers that the sketches estimate.
ACTIVE_PHONES_TRAILING_SQL = PARSED_CTE + """
, active AS (SELECT DISTINCT CAST(timezone('UTC', event_time) AS DATE) AS day, phone FROM valid WHERE event_time IS NOT NULL)
SELECT d.day, count(DISTINCT a.phone) AS n_phones
FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day BETWEEN d.day - 6 AND d.day
GROUP BY d.day
"""

PHONE_RETENTION_SQL = PARSED_CTE + """
, active AS (SELECT DISTINCT CAST(timezone('UTC', event_time) AS DATE) AS day, phone FROM valid WHERE event_time IS NOT NULL),
first_days AS (SELECT phone, min(day) AS first_day FROM active GROUP BY phone)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS n_phones
FROM active JOIN first_days USING (phone) GROUP BY first_day, day
"""

SILENT_PHONES_SQL = PARSED_CTE + """
, seen AS (
    SELECT phone, ingest_time AS last_seen, lead(ingest_time) OVER (PARTITION BY phone ORDER BY ingest_time) AS next_seen FROM valid
)
SELECT DISTINCT phone, last_seen FROM seen
WHERE coalesce(next_seen, (SELECT max(ingest_time) FROM traffic_log)) - last_seen > INTERVAL 7 DAY
"""
