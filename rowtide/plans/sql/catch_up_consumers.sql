-- Advance the chosen consumers to the newest feed version; one row per consumer.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH p AS (SELECT consumer, max(end_version) AS position FROM consumer_batches
  WHERE consumer IN ('enriched_orders', 'order_lines') GROUP BY consumer)
SELECT consumer, position AS from_version,
  (SELECT count(*) FROM order_changes c WHERE c._commit_version > p.position) AS events_read,
  greatest(position, coalesce((SELECT max(_commit_version) FROM order_changes c WHERE c._commit_version > p.position), position)) AS to_version
FROM p
