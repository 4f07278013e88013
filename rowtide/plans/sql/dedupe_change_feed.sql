-- The feed with replayed copies removed: each distinct event once.
-- DuckDB over views named like the tables; a test compares the job with it.
SELECT DISTINCT order_id, customer, region, amount, order_date, _change_type, _commit_version, _commit_timestamp FROM order_changes
