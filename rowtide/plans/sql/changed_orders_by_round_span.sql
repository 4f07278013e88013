-- Distinct orders changed over every run of consecutive rounds.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH r AS (
  SELECT marker_id, baseline_version, row_number() OVER o AS n, lead(baseline_version) OVER o AS nxt
  FROM (SELECT DISTINCT * FROM round_markers) WINDOW o AS (ORDER BY baseline_version, marker_id)
)
SELECT a.marker_id AS first_marker_id, b.marker_id AS last_marker_id, count(DISTINCT c.order_id) AS changed_orders
FROM r a JOIN r b ON a.n <= b.n
LEFT JOIN order_changes c ON c._commit_version > a.baseline_version AND (b.nxt IS NULL OR c._commit_version <= b.nxt)
GROUP BY 1, 2
