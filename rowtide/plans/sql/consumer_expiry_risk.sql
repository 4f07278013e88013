-- Per consumer: unread events, and how many of them retention would expire.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH p AS (SELECT consumer, max(end_version) AS position FROM consumer_batches GROUP BY consumer)
SELECT p.consumer, p.position,
  (SELECT count(*) FROM order_changes c WHERE c._commit_version > p.position) AS unread_events,
  (SELECT count(*) FROM order_changes c WHERE c._commit_version > p.position AND c._commit_timestamp < TIMESTAMPTZ '2026-12-01 00:00:00+00') AS expiring_unread,
  (SELECT count(*) FROM order_changes c WHERE c._commit_version > p.position AND c._commit_timestamp < TIMESTAMPTZ '2026-12-01 00:00:00+00') > 0 AS at_risk
FROM p
