"""Reference SQL (DuckDB) for the order jobs in :mod:`loomkit.plans.orders`."""

ORDER_PRODUCT_NAMES_SQL = """
SELECT o.line_id, o.order_id, o.product_id, o.quantity, p.name
FROM order_lines o JOIN products p ON o.product_id = p.product_id
"""

TOP_LINE_CTE = """
WITH top AS (
    SELECT order_id, product_id, amount FROM (
        SELECT order_id, product_id, amount,
               row_number() OVER (PARTITION BY order_id ORDER BY amount DESC, product_id ASC NULLS LAST) AS rn
        FROM order_lines
        WHERE amount IS NOT NULL
    ) WHERE rn = 1
)
"""

TOP_AMOUNT_PER_ORDER_SQL = TOP_LINE_CTE + "SELECT order_id, product_id, amount FROM top"

TOP_LINES_PER_ORDER_SQL = """
WITH lines AS (SELECT DISTINCT line_id, order_id, product_id, amount FROM order_lines WHERE amount IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY amount DESC, product_id ASC NULLS LAST, line_id ASC) AS rank
    FROM lines
)
SELECT order_id, CAST(rank AS INTEGER) AS rank, line_id, product_id, amount FROM ranked WHERE rank <= 3
"""

TOP_PRODUCT_NAME_PER_ORDER_SQL = TOP_LINE_CTE + """
, names AS (SELECT product_id, min(name) AS name FROM products GROUP BY product_id)
SELECT t.order_id, t.product_id, t.amount, n.name
FROM top t LEFT JOIN names n ON t.product_id = n.product_id
"""

ORDER_REVENUE_BY_PRODUCT_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE product_id IS NOT NULL)
SELECT product_id, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
       CAST(sum(quantity) AS BIGINT) AS quantity, sum(amount) AS amount,
       product_id IN (SELECT product_id FROM products) AS known
FROM lines
GROUP BY product_id
"""

ORPHAN_ORDER_LINES_SQL = """
WITH lines AS (SELECT DISTINCT line_id, order_id, product_id FROM order_lines)
SELECT line_id, order_id, product_id,
       CASE WHEN product_id IS NULL THEN 'null_product' ELSE 'unknown_product' END AS reason
FROM lines
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products)
"""

ORDER_LINES_DEDUP_SQL = """
SELECT DISTINCT line_id, order_id, product_id, quantity, amount, timezone('UTC', entered_at) AS entered_at
FROM order_lines
"""

PRODUCT_ID_CONFLICTS_SQL = """
SELECT product_id, count(*) AS n_rows,
       list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))) AS names,
       bool_or(name IS NULL) AS has_null_name
FROM products
GROUP BY product_id
HAVING count(*) > 1
"""

ORDER_TOTALS_MERGE_SQL = """
SELECT order_id, count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(amount) AS DECIMAL(20, 1)) AS amount, timezone('UTC', max(entered_at)) AS last_entered
FROM (SELECT DISTINCT * FROM order_lines)
GROUP BY order_id
"""
