-- Running totals per change type, kept by a stateful streaming aggregation.
-- DuckDB over views named like the tables; a test compares the job with it.
SELECT _change_type AS change, count(*) AS events, max(_commit_version) AS max_version FROM order_changes GROUP BY _change_type
