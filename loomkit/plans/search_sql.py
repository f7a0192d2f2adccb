"""Reference SQL (DuckDB) for the jobs in :mod:`loomkit.plans.search`.

DuckDB cannot repair invalid UTF-8 the way these jobs do, so each statement
reads ``prose`` and ``keys``, which have the columns path, line_no and line.
"""

WORDS_CTE = """
WITH lines AS (SELECT path, line_no, list_filter(string_split(line, ' '), lambda w: w <> '') AS words FROM prose),
per_file AS (SELECT path, word, count(*) AS n FROM (SELECT path, unnest(words) AS word FROM lines) GROUP BY path, word)
"""

GLOSSARY_MENTIONS_SQL = """
WITH terms AS (SELECT DISTINCT string_split(line, ' ')[1] AS term FROM keys)
SELECT term, count(p.line) AS n_lines, count(DISTINCT p.path) AS n_files
FROM terms LEFT JOIN prose p ON contains(p.line, term)
WHERE term <> '' GROUP BY term
"""

FILE_SEARCH_SQL = WORDS_CTE + """
, lengths AS (SELECT path, sum(n) AS length FROM per_file GROUP BY path),
whole AS (SELECT count(*) AS files, avg(length) AS mean FROM lengths),
asked AS (SELECT DISTINCT query, unnest(string_split(query, ' ')) AS word FROM (VALUES ('velo'), ('Velo velo'), ('velo, 😀')) q(query)),
in_files AS (SELECT word, count(*) AS df FROM per_file GROUP BY word),
scores AS (
    SELECT query, path,
           round(sum(ln(1 + (files - df + 0.5) / (df + 0.5)) * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * length / mean))), 6) AS score
    FROM asked JOIN per_file USING (word) JOIN in_files USING (word) JOIN lengths USING (path), whole
    GROUP BY query, path
)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, path) AS INTEGER) AS rank, path, score
FROM scores QUALIFY rank <= 10
"""

WORD_PAIRS_SQL = WORDS_CTE + """
, pairs AS (
    SELECT words[i] AS first, words[i + 1] AS second FROM (SELECT words, unnest(range(1, len(words))) AS i FROM lines)
), counts AS (SELECT first, second, count(*) AS n FROM pairs GROUP BY first, second),
weighed AS (
    SELECT *, sum(n) OVER () AS total, sum(n) OVER (PARTITION BY first) AS a, sum(n) OVER (PARTITION BY second) AS b FROM counts
)
SELECT first, second, n, ln(n * total / (a * b)) AS score FROM weighed WHERE n >= 5
"""
