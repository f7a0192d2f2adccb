"""Reference SQL (DuckDB) for the jobs in :mod:`loomkit.plans.loads`."""

from loomkit.plans.traffic_sql import PARSED_CTE

_FEEDS = {
    "traffic_log": ("parsed", "log_id", "up_flow IS NULL OR down_flow IS NULL"),
    "url_visits": ("url_visits", "visit_id", "url IS NULL"),
    "order_lines": ("order_lines", "line_id", "product_id IS NULL"),
    "friend_list_updates": ("friend_list_updates", "update_id", "line IS NULL OR NOT contains(line, ':') OR trim(string_split(line, ':')[1], ' ') = ''"),
}

FEEDS_LOAD_WITH_COUNTS_SQL = PARSED_CTE + " UNION ALL ".join(
    f"""
SELECT '{feed}' AS feed, count(*) AS n_read, count(*) - count(DISTINCT {row}) AS n_copies,
       count(DISTINCT CASE WHEN {bad} THEN {row} END) AS n_rejected, count(DISTINCT CASE WHEN NOT ({bad}) THEN {row} END) AS n_loaded
FROM {table}"""
    for feed, (table, row, bad) in _FEEDS.items()
)
