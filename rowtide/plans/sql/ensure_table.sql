-- Open the keyed table with its fixed schema, creating it empty only if absent.
-- DuckDB over views named like the tables; a test compares the job with it.
SELECT order_id, customer, region, amount, order_date FROM source_orders
