-- Replace the baseline table with one row: the newest feed version, seed rows, reset time.
-- DuckDB over views named like the tables; a test compares the job with it.
SELECT (SELECT max(_commit_version) FROM order_changes) AS baseline_version, 1000::BIGINT AS seed_rows, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS reset_at
