-- Per consumer: events of the current round still to read, and a status.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH p AS (SELECT consumer, max(end_version) AS position FROM consumer_batches GROUP BY consumer),
s AS (SELECT count(*) AS n FROM order_changes WHERE _commit_version > (SELECT baseline_version FROM round_markers ORDER BY reset_at DESC, marker_id DESC LIMIT 1)),
r AS (SELECT p.consumer, p.position, (SELECT count(*) FROM order_changes c WHERE c._commit_version > (SELECT baseline_version FROM round_markers ORDER BY reset_at DESC, marker_id DESC LIMIT 1) AND c._commit_version <= p.position) AS round_events FROM p)
SELECT r.consumer, r.position, r.round_events, greatest(0, s.n - r.round_events) AS pending,
  CASE WHEN s.n = 0 THEN 'no changes' WHEN greatest(0, s.n - r.round_events) = 0 THEN 'caught up' ELSE 'pending' END AS status
FROM r, s
