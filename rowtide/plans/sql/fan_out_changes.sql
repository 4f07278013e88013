-- Every non-pre-image event copied once per line number 1..n, deletes included.
-- DuckDB over views named like the tables; a test compares the job with it.
SELECT order_id, l.n::INTEGER AS line_number, customer, region, amount, order_date,
  _change_type, _commit_version, _commit_timestamp
FROM order_changes, (SELECT unnest([1, 2]) AS n) l
WHERE _change_type <> 'update_preimage'
