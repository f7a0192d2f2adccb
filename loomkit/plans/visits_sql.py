"""Reference SQL (DuckDB) for the jobs in :mod:`loomkit.plans.visits`."""

from loomkit.plans.traffic_sql import PARSED_CTE

HOSTS_CTE = PARSED_CTE + r"""
, visits AS (
    SELECT DISTINCT visit_id, visited_at,
           nullif(lower(regexp_extract(regexp_replace(regexp_replace(url, '^[ \t]+|[ \t]+$', '', 'g'),
                                                      '^[A-Za-z][A-Za-z0-9+.\-]*://', ''), '^([^/?#:]*)', 1)), '') AS host
    FROM url_visits
), lines AS (
    SELECT DISTINCT log_id, event_time, nullif(lower(domain), '') AS host,
           CASE WHEN up_flow IS NOT NULL AND down_flow IS NOT NULL THEN CAST(up_flow AS HUGEINT) + down_flow END AS flow
    FROM parsed
)
"""

VISIT_LAST_GATEWAY_LINE_SQL = HOSTS_CTE + """
, last_of_moment AS (
    SELECT host, event_time, max(log_id) AS log_id FROM lines WHERE host IS NOT NULL AND event_time IS NOT NULL GROUP BY host, event_time
)
SELECT v.visit_id, v.visited_at, l.log_id, l.event_time
FROM visits v ASOF LEFT JOIN last_of_moment l ON v.host = l.host AND v.visited_at >= l.event_time
"""

VISIT_TRAFFIC_NEARBY_SQL = HOSTS_CTE + """
SELECT v.visit_id, count(l.flow) AS n_lines, CAST(coalesce(sum(l.flow), 0) AS DECIMAL(38, 0)) AS sum_flow
FROM visits v LEFT JOIN lines l
  ON v.host = l.host AND l.event_time BETWEEN v.visited_at - INTERVAL 5 MINUTE AND v.visited_at + INTERVAL 5 MINUTE
GROUP BY v.visit_id
"""

TRAFFIC_BY_KNOWN_SITE_SQL = HOSTS_CTE + """
, domains AS (
    SELECT nullif(lower(domain), '') AS host, count(*) AS n_lines, sum(CAST(up_flow AS HUGEINT) + down_flow) AS flow FROM valid GROUP BY 1
), sites AS (SELECT DISTINCT host AS site FROM visits WHERE host IS NOT NULL),
placed AS (
    SELECT d.host, any_value(d.n_lines) AS n_lines, any_value(d.flow) AS flow, arg_max(s.site, length(s.site)) AS site
    FROM domains d LEFT JOIN sites s ON d.host = s.site OR ends_with(d.host, '.' || s.site)
    GROUP BY d.host
)
SELECT site, CAST(sum(n_lines) AS BIGINT) AS n_lines, CAST(sum(flow) AS DECIMAL(38, 0)) AS sum_flow FROM placed GROUP BY site
"""

VISIT_GATEWAY_MATCH_SQL = HOSTS_CTE + """
, late AS (SELECT DISTINCT log_id FROM traffic_log WHERE ingest_time NOT BETWEEN event_time AND event_time + INTERVAL 4 DAY)
SELECT v.visit_id, l.log_id
FROM visits v JOIN lines l ON v.host = l.host AND l.event_time BETWEEN v.visited_at AND v.visited_at + INTERVAL 1 MINUTE
WHERE l.log_id NOT IN (SELECT log_id FROM late)
"""
