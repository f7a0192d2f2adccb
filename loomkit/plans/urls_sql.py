"""Reference SQL (DuckDB) for the URL jobs in :mod:`loomkit.plans.urls`."""

ROUTE_URLS_SQL = """
SELECT visit_id, url,
       CASE WHEN contains(url, '.example.org') THEN 'org'
            WHEN contains(url, 'shop.') THEN 'shop'
            WHEN contains(url, '.test') THEN 'test'
            ELSE 'other' END AS route
FROM url_visits
"""

URL_HOST_COUNTS_SQL = r"""
WITH visits AS (SELECT DISTINCT visit_id, url FROM url_visits WHERE url IS NOT NULL),
trimmed AS (SELECT regexp_replace(url, '^[ \t]+|[ \t]+$', '', 'g') AS url FROM visits),
hosts AS (
    SELECT lower(regexp_extract(regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.\-]*://', ''), '^([^/?#:]*)', 1)) AS host,
           url
    FROM trimmed
)
SELECT host, count(*) AS n_visits, count(DISTINCT url) AS n_urls
FROM hosts
WHERE host <> ''
GROUP BY host
"""
