-- Per consumer: how long after its newest event each committed batch was committed.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH b AS (
  SELECT DISTINCT consumer, batch_id, start_version, end_version, committed_at FROM consumer_batches
  WHERE end_version IS NOT NULL AND committed_at IS NOT NULL
), per AS (
  SELECT b.consumer, b.batch_id, b.committed_at, max(c._commit_timestamp) AS data_time
  FROM b JOIN order_changes c ON c._commit_version > b.start_version AND c._commit_version <= b.end_version
  GROUP BY b.consumer, b.batch_id, b.committed_at
), lat AS (
  SELECT consumer, trunc((epoch_us(committed_at) - epoch_us(data_time)) / 1000000)::BIGINT AS latency FROM per
)
SELECT consumer, count(*) AS batches, max(latency) AS max_latency_seconds, sum(latency)::BIGINT AS total_latency_seconds,
  count(*) FILTER (WHERE latency > 3600) AS late_batches
FROM lat GROUP BY consumer
