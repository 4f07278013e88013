-- Per consumer and change type: feed events above its position, and the oldest one.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH p AS (SELECT consumer, max(end_version) AS position FROM consumer_batches GROUP BY consumer)
SELECT p.consumer, c._change_type AS change, count(*) AS pending_events, min(c._commit_version) AS oldest_pending_version
FROM p JOIN order_changes c ON p.position IS NULL OR c._commit_version > p.position
GROUP BY p.consumer, c._change_type
