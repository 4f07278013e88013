-- Per consumer: versions and seconds behind the feed, commit time, running flag.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH p AS (SELECT consumer, max(end_version) AS position, bool_or(end_version IS NULL) AS running FROM consumer_batches GROUP BY consumer),
t AS (SELECT max(_commit_version) AS vmax, max(_commit_timestamp) AS tmax FROM order_changes),
c AS (SELECT b.consumer, max(b.committed_at) AS committed_at FROM consumer_batches b JOIN p ON b.consumer = p.consumer AND b.end_version = p.position GROUP BY b.consumer),
d AS (SELECT p.consumer, (SELECT max(_commit_timestamp) FROM order_changes o WHERE o._commit_version <= p.position) AS data_time FROM p)
SELECT p.consumer, p.position, c.committed_at, d.data_time, CASE WHEN p.position IS NOT NULL THEN greatest(0, t.vmax - p.position) END AS versions_behind,
  (epoch_us(t.tmax) - epoch_us(d.data_time)) // 1000000 AS seconds_behind, p.running
FROM p LEFT JOIN c ON p.consumer = c.consumer LEFT JOIN d ON p.consumer = d.consumer, t
