-- The orders with the most distinct change events (pre-images excluded).
-- DuckDB over views named like the tables; a test compares the job with it.
WITH d AS (SELECT DISTINCT order_id, customer, region, amount, order_date, _change_type, _commit_version, _commit_timestamp FROM order_changes WHERE order_id IS NOT NULL AND _change_type <> 'update_preimage'),
c AS (SELECT order_id, count(*) AS changes, min(_commit_version) AS first_version, max(_commit_version) AS last_version FROM d GROUP BY order_id)
SELECT (row_number() OVER (ORDER BY changes DESC, order_id))::INTEGER AS rank, order_id, changes, first_version, last_version
FROM c ORDER BY changes DESC, order_id LIMIT 20
