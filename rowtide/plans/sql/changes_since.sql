-- Feed events newer than ``version``.
-- DuckDB over views named like the tables; a test compares the job with it.
SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version, _commit_timestamp FROM order_changes WHERE _commit_version > 30000000
