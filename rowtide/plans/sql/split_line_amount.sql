-- Line-level change view: lines 1..n with the amount split, narrowed to line columns.
-- DuckDB over views named like the tables; a test compares the job with it.
SELECT order_id, l.n::INTEGER AS line_number, customer, region,
  round(amount * 0.5, 2)::DECIMAL(12,2) AS line_amount, _change_type, _commit_version, _commit_timestamp
FROM order_changes, (SELECT unnest([1, 2]) AS n) l
WHERE _change_type <> 'update_preimage'
