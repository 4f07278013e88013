-- Per reset marker: the newest commit version at or before its reset time.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH m AS (SELECT DISTINCT marker_id, reset_at, baseline_version FROM round_markers),
v AS (SELECT _commit_version, max(_commit_timestamp) AS ts FROM order_changes GROUP BY _commit_version),
b AS (SELECT m.marker_id, max(v._commit_version) AS version FROM m LEFT JOIN v ON v.ts <= m.reset_at GROUP BY m.marker_id)
SELECT m.marker_id, m.reset_at, m.baseline_version, b.version, v.ts AS commit_timestamp
FROM m JOIN b ON m.marker_id = b.marker_id LEFT JOIN v ON v._commit_version = b.version
