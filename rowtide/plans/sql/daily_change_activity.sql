-- Events per UTC day and change type, with the number of orders touched.
-- DuckDB over views named like the tables; a test compares the job with it.
SELECT timezone('UTC', _commit_timestamp)::DATE AS commit_day, _change_type AS change, count(*) AS events, count(DISTINCT order_id) AS orders
FROM order_changes GROUP BY 1, 2
