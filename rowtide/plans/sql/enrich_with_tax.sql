-- Every feed event with ``amount_with_tax`` added.
-- DuckDB over views named like the tables; a test compares the job with it.
SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version, _commit_timestamp, round(amount * 1.10, 2)::DECIMAL(12,2) AS amount_with_tax FROM order_changes
