-- Table history: one row per commit version with its time and change counts.
-- DuckDB over views named like the tables; a test compares the job with it.
SELECT _commit_version AS version, max(_commit_timestamp) AS commit_timestamp, count(*) AS events,
  count(*) FILTER (WHERE _change_type = 'insert') AS inserts,
  count(*) FILTER (WHERE _change_type = 'update_postimage') AS updates,
  count(*) FILTER (WHERE _change_type = 'update_preimage') AS preimages,
  count(*) FILTER (WHERE _change_type = 'delete') AS deletes,
  count(DISTINCT order_id) AS distinct_orders
FROM order_changes GROUP BY _commit_version
