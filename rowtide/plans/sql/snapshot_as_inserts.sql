-- Every keyed-table row as one insert event at the snapshot version.
-- DuckDB over views named like the tables; a test compares the job with it.
SELECT order_id, customer, region, amount, order_date, 'insert' AS _change_type,
  0::BIGINT AS _commit_version, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS _commit_timestamp FROM source_orders
