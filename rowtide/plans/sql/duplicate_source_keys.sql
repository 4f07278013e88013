-- Keys stored more than once in the keyed table, plus the NULL key if present.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH s AS (SELECT * FROM source_orders),
g AS (SELECT order_id, count(*) AS copies, min(amount) AS min_amount, max(amount) AS max_amount FROM s GROUP BY order_id),
d AS (SELECT order_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM s) GROUP BY order_id)
SELECT g.order_id, g.copies, d.distinct_rows, g.min_amount, g.max_amount
FROM g JOIN d ON g.order_id IS NOT DISTINCT FROM d.order_id
WHERE g.copies > 1 OR g.order_id IS NULL
