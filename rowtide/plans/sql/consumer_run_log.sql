-- Per committed consumer batch: events read, upserts, deletes, highest version.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH b AS (SELECT DISTINCT consumer, batch_id, start_version, end_version FROM consumer_batches WHERE end_version IS NOT NULL)
SELECT b.consumer, b.batch_id, count(c._commit_version) AS events,
  count(*) FILTER (WHERE c._change_type IN ('insert', 'update_postimage')) AS upserts,
  count(*) FILTER (WHERE c._change_type = 'delete') AS deletes, max(c._commit_version) AS highest_version
FROM b LEFT JOIN order_changes c ON c._commit_version > b.start_version AND c._commit_version <= b.end_version
GROUP BY b.consumer, b.batch_id
