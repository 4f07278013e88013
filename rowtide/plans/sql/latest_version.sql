-- The newest commit version of the feed.
-- DuckDB over views named like the tables; a test compares the job with it.
SELECT max(_commit_version) AS latest_version FROM order_changes
