"""Reference SQL (DuckDB) for the traffic reports, used to check the Spark jobs.

Each constant is one SELECT over the traffic_log table that states what the
matching job in :mod:`loomkit.plans.traffic` returns. Timestamps are turned
into UTC wall-clock values so that results compare across engines.
"""

# Every row with its fields (trailing empty fields dropped) and a validity flag.
PARSED_CTE = r"""
WITH split AS (
    SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
    FROM traffic_log
), parsed AS (
    SELECT *,
           CASE WHEN line IS NOT NULL AND len(f) >= 3
                     AND regexp_full_match(f[len(f) - 2], '[+-]?[0-9]+')
                     AND regexp_full_match(f[len(f) - 1], '[+-]?[0-9]+')
                THEN TRY_CAST(f[len(f) - 2] AS BIGINT) END AS up_flow,
           CASE WHEN line IS NOT NULL AND len(f) >= 3
                     AND regexp_full_match(f[len(f) - 2], '[+-]?[0-9]+')
                     AND regexp_full_match(f[len(f) - 1], '[+-]?[0-9]+')
                THEN TRY_CAST(f[len(f) - 1] AS BIGINT) END AS down_flow,
           CASE WHEN line IS NOT NULL AND len(f) >= 3 THEN f[2] END AS phone,
           CASE WHEN line IS NOT NULL AND len(f) >= 7 THEN f[4] ELSE '' END AS domain,
           CASE WHEN line IS NOT NULL AND len(f) >= 3 THEN f[len(f)] END AS status
    FROM split
), valid AS (
    SELECT * FROM parsed WHERE up_flow IS NOT NULL AND down_flow IS NOT NULL
)
"""

PHONE_TOTALS_SQL = PARSED_CTE + """
SELECT phone,
       CAST(sum(up_flow) AS BIGINT) AS up_flow,
       CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS sum_flow
FROM valid
GROUP BY phone
"""

TRAFFIC_RECORDS_SQL = PARSED_CTE + """
SELECT log_id, phone, up_flow, down_flow, up_flow + down_flow AS sum_flow
FROM valid
"""

PREFIX_TOTALS_SQL = PARSED_CTE + """
SELECT phone,
       CAST(sum(up_flow) AS BIGINT) AS up_flow,
       CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS sum_flow,
       CAST(CASE WHEN starts_with(phone, '136') THEN 0 WHEN starts_with(phone, '137') THEN 1
                 WHEN starts_with(phone, '138') THEN 2 WHEN starts_with(phone, '139') THEN 3
                 ELSE 4 END AS INTEGER) AS bucket
FROM valid
GROUP BY phone
"""


def _summary(key: str) -> str:
    return f"""
SELECT {key},
       count(*) AS n_lines,
       CAST(sum(up_flow) AS BIGINT) AS up_flow,
       CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS sum_flow
FROM valid
GROUP BY {key}
"""


TRAFFIC_BY_STATUS_SQL = PARSED_CTE + _summary("status")

TRAFFIC_BY_DOMAIN_SQL = PARSED_CTE + _summary("domain")

PHONE_DAILY_TOTALS_SQL = PARSED_CTE + """
SELECT phone,
       CAST(timezone('UTC', event_time) AS DATE) AS day,
       count(*) AS n_lines,
       CAST(sum(up_flow) AS BIGINT) AS up_flow,
       CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS sum_flow
FROM valid
WHERE event_time IS NOT NULL
GROUP BY 1, 2
"""

TRAFFIC_HOURLY_TOTALS_SQL = PARSED_CTE + """
SELECT date_trunc('hour', timezone('UTC', event_time)) AS hour,
       count(*) AS n_lines,
       count(DISTINCT phone) AS n_phones,
       CAST(sum(up_flow) AS BIGINT) AS up_flow,
       CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS sum_flow
FROM valid
GROUP BY 1
"""

TRAFFIC_FILE_QUALITY_SQL = PARSED_CTE + """
SELECT source_file,
       count(*) AS n_rows,
       CAST(sum(CASE WHEN up_flow IS NOT NULL AND down_flow IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_valid,
       CAST(sum(CASE WHEN up_flow IS NOT NULL AND down_flow IS NOT NULL THEN 0 ELSE 1 END) AS BIGINT) AS n_invalid,
       count(*) - count(DISTINCT log_id) AS n_extra_copies
FROM parsed
GROUP BY source_file
"""

TRAFFIC_QUARANTINE_SQL = PARSED_CTE + """
SELECT log_id, source_file, line,
       CASE WHEN line IS NULL THEN 'null_line'
            WHEN len(f) < 3 THEN 'too_few_fields'
            WHEN NOT regexp_full_match(f[len(f) - 2], '[+-]?[0-9]+')
                 OR TRY_CAST(f[len(f) - 2] AS BIGINT) IS NULL THEN 'bad_up'
            ELSE 'bad_down' END AS reason
FROM parsed
WHERE up_flow IS NULL OR down_flow IS NULL
"""

PREFIX_BUCKET_LOAD_SQL = PARSED_CTE + """
, per_bucket AS (
    SELECT CASE WHEN starts_with(phone, '136') THEN 0 WHEN starts_with(phone, '137') THEN 1
                WHEN starts_with(phone, '138') THEN 2 WHEN starts_with(phone, '139') THEN 3
                ELSE 4 END AS bucket,
           count(DISTINCT phone) AS n_phones,
           count(*) AS n_lines,
           sum(up_flow) AS up_flow,
           sum(down_flow) AS down_flow
    FROM valid
    GROUP BY 1
)
SELECT CAST(b.bucket AS INTEGER) AS bucket,
       CAST(coalesce(n_phones, 0) AS BIGINT) AS n_phones,
       CAST(coalesce(n_lines, 0) AS BIGINT) AS n_lines,
       CAST(coalesce(up_flow, 0) AS BIGINT) AS up_flow,
       CAST(coalesce(down_flow, 0) AS BIGINT) AS down_flow,
       CAST(coalesce(up_flow, 0) + coalesce(down_flow, 0) AS BIGINT) AS sum_flow
FROM range(5) AS b(bucket)
LEFT JOIN per_bucket USING (bucket)
"""

TOP_PHONES_BY_TRAFFIC_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY sum_flow DESC, phone) AS INTEGER) AS rank, "
    "phone, up_flow, down_flow, sum_flow FROM ("
    + PHONE_TOTALS_SQL
    + ") ORDER BY sum_flow DESC, phone LIMIT 20"
)

HOT_PHONE_REPORT_SQL = PARSED_CTE + """
, per_phone AS (SELECT phone, count(*) AS n_lines FROM valid GROUP BY phone),
total AS (SELECT count(*) AS n FROM valid)
SELECT phone, n_lines, n_lines / n AS share
FROM per_phone, total
WHERE n_lines >= 0.01 * n
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
       count(*) AS n_rows,
       CAST(sum(CASE WHEN epoch_us(ingest_time) - epoch_us(event_time) > 3600000000 THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
       CAST(floor(max(epoch_us(ingest_time) - epoch_us(event_time)) / 1000000) AS BIGINT) AS max_delay_s
FROM traffic_log
WHERE event_time IS NOT NULL
GROUP BY 1
"""

REDELIVERED_LOG_ROWS_SQL = """
SELECT log_id, count(*) AS n_copies FROM traffic_log GROUP BY log_id HAVING count(*) > 1
"""

TRAFFIC_LOG_DEDUP_SQL = """
SELECT DISTINCT log_id, source_file, timezone('UTC', event_time) AS event_time,
       timezone('UTC', ingest_time) AS ingest_time, line
FROM traffic_log
"""

TRAFFIC_QUARANTINE_STREAM_SQL = (
    "SELECT log_id, line, reason FROM (" + TRAFFIC_QUARANTINE_SQL + ")"
)

BUCKET_FILE_LAYOUT_SQL = (
    "SELECT bucket, phone, row_number() OVER (PARTITION BY bucket ORDER BY phone) AS position FROM ("
    + PREFIX_TOTALS_SQL
    + ")"
)

TRAFFIC_CUBE_SQL = PARSED_CTE + """
, dated AS (SELECT domain, status, CAST(timezone('UTC', event_time) AS DATE) AS day, up_flow, down_flow FROM valid)
SELECT concat_ws(',', CASE WHEN grouping(domain) = 0 THEN 'domain' END, CASE WHEN grouping(status) = 0 THEN 'status' END,
                 CASE WHEN grouping(day) = 0 THEN 'day' END) AS level,
       domain, status, day, count(*) AS n_lines,
       CAST(sum(up_flow) AS DECIMAL(38, 0)) AS up_flow, CAST(sum(down_flow) AS DECIMAL(38, 0)) AS down_flow
FROM dated GROUP BY CUBE (domain, status, day)
HAVING count(*) > 0
"""
