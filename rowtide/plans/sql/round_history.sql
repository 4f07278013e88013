-- Change activity of every round between consecutive resets, by change type.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH m AS (SELECT DISTINCT * FROM round_markers),
r AS (SELECT marker_id, baseline_version, lead(baseline_version) OVER (ORDER BY baseline_version, marker_id) AS nxt FROM m)
SELECT r.marker_id, r.baseline_version, count(c._commit_version) AS events,
  count(*) FILTER (WHERE c._change_type = 'insert') AS inserts,
  count(*) FILTER (WHERE c._change_type = 'update_postimage') AS updates,
  count(*) FILTER (WHERE c._change_type = 'update_preimage') AS preimages,
  count(*) FILTER (WHERE c._change_type = 'delete') AS deletes,
  count(DISTINCT c.order_id) AS distinct_orders
FROM r LEFT JOIN order_changes c ON c._commit_version > r.baseline_version AND (r.nxt IS NULL OR c._commit_version <= r.nxt)
GROUP BY r.marker_id, r.baseline_version
