"""Reference SQL (DuckDB) for the file-system listing jobs in :mod:`loomkit.plans.listing`."""

STORAGE_BY_OWNER_SQL = """
SELECT owner,
       CAST(sum(CASE WHEN NOT is_dir THEN 1 ELSE 0 END) AS BIGINT) AS n_files,
       CAST(sum(CASE WHEN is_dir THEN 1 ELSE 0 END) AS BIGINT) AS n_dirs,
       CAST(sum(CASE WHEN NOT is_dir THEN length ELSE 0 END) AS BIGINT) AS n_bytes,
       CAST(sum(CASE WHEN NOT is_dir THEN length * replication ELSE 0 END) AS BIGINT) AS raw_bytes
FROM fs_listing
GROUP BY owner
"""

SMALL_FILES_BY_FOLDER_SQL = """
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
       count(*) AS n_files,
       CAST(sum(CASE WHEN length < 16777216 THEN 1 ELSE 0 END) AS BIGINT) AS n_small,
       CAST(sum(CASE WHEN length < 16777216 THEN length ELSE 0 END) AS BIGINT) AS small_bytes,
       CAST(sum(length) AS BIGINT) AS n_bytes
FROM fs_listing
WHERE NOT is_dir
GROUP BY 1
"""

NAMENODE_MEMORY_ESTIMATE_SQL = """
WITH per_owner AS (
    SELECT owner,
           CAST(sum(CASE WHEN NOT is_dir THEN 1 ELSE 0 END) AS BIGINT) AS n_files,
           CAST(sum(CASE WHEN is_dir THEN 1 ELSE 0 END) AS BIGINT) AS n_dirs,
           CAST(sum(CASE WHEN NOT is_dir AND length > 0 THEN (length + block_size - 1) // block_size ELSE 0 END)
                AS BIGINT) AS n_blocks
    FROM fs_listing
    GROUP BY owner
)
SELECT owner, n_files, n_dirs, n_blocks, 150 * (n_files + n_dirs + n_blocks) AS est_bytes FROM per_owner
"""

INPUT_SPLIT_ESTIMATE_SQL = """
WITH files AS (
    SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
           regexp_extract(path, '([^/]*)$', 1) AS name, length AS r, block_size AS s
    FROM fs_listing
    WHERE NOT is_dir
), visible AS (
    SELECT * FROM files WHERE NOT (starts_with(name, '_') OR starts_with(name, '.'))
)
SELECT folder,
       count(*) AS n_files,
       CAST(sum(r) AS BIGINT) AS n_bytes,
       CAST(sum(CASE WHEN r = 0 OR ends_with(name, '.gz') OR ends_with(name, '.snappy') THEN 1
                     ELSE greatest(0, CAST(ceil((10 * r - 11 * s) / (10 * s)) AS BIGINT)) + 1 END) AS BIGINT)
           AS n_splits
FROM visible
GROUP BY folder
"""

DIRECTORY_SIZE_ROLLUP_SQL = """
WITH files AS (
    SELECT path, length FROM fs_listing WHERE NOT is_dir
), ancestors AS (
    SELECT '/' AS folder, length FROM files
    UNION ALL
    SELECT substr(path, 1, i - 1) AS folder, length
    FROM files, range(2, length(path) + 1) AS t(i)
    WHERE substr(path, i, 1) = '/'
)
SELECT folder,
       CAST(CASE WHEN folder = '/' THEN 0 ELSE length(folder) - length(replace(folder, '/', '')) END AS INTEGER)
           AS depth,
       count(*) AS n_files,
       CAST(sum(length) AS BIGINT) AS n_bytes
FROM ancestors
GROUP BY folder
"""

FILE_LISTING_REPORT_SQL = """
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name, length, timezone('UTC', modified) AS modified,
       owner, grp, permission, replication, block_size,
       CAST(CASE WHEN length > 0 THEN (length + block_size - 1) // block_size ELSE 0 END AS BIGINT) AS n_blocks
FROM fs_listing
WHERE NOT is_dir AND starts_with(path, '/')
"""

DIRECTORY_CHILDREN_SUMMARY_SQL = """
WITH below AS (
    SELECT *, split_part(substr(path, length('/user/') + 1), '/', 1) AS name
    FROM fs_listing
    WHERE starts_with(path, '/user/')
)
SELECT name,
       bool_or(NOT is_dir AND path = '/user/' || name) AS is_file,
       CAST(sum(CASE WHEN NOT is_dir THEN 1 ELSE 0 END) AS BIGINT) AS n_files,
       CAST(sum(CASE WHEN NOT is_dir THEN length ELSE 0 END) AS BIGINT) AS n_bytes
FROM below
GROUP BY name
"""

OLD_RUNS_CLEANUP_PLAN_SQL = """
WITH runs AS (
    SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS dataset, modified FROM fs_listing
    WHERE is_dir AND regexp_matches(path, '/run-[^/]*$') AND path || '/_SUCCESS' IN (SELECT path FROM fs_listing WHERE NOT is_dir)
), aged AS (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY modified DESC, path DESC) AS age FROM runs
)
SELECT r.path, r.dataset, count(*) AS n_files, CAST(sum(CAST(f.length AS HUGEINT) * f.replication) AS DECIMAL(38, 0)) AS freed_bytes
FROM aged r JOIN fs_listing f ON NOT f.is_dir AND starts_with(f.path, r.path || '/')
WHERE r.age > 1 GROUP BY r.path, r.dataset
"""
