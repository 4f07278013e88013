-- Per consumer: gaps, overlaps and repeated commits among its batches.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH s AS (SELECT consumer, count(*) AS stored, count(*) FILTER (WHERE end_version IS NULL) AS running FROM consumer_batches GROUP BY consumer),
ds AS (SELECT consumer, count(*) AS dn FROM (SELECT DISTINCT * FROM consumer_batches) GROUP BY consumer),
d AS (SELECT DISTINCT * FROM consumer_batches WHERE end_version IS NOT NULL),
l AS (SELECT *, lag(end_version) OVER (PARTITION BY consumer ORDER BY batch_id, start_version, end_version) AS prev_end FROM d),
g AS (SELECT consumer, count(DISTINCT batch_id) AS batches,
        count(*) FILTER (WHERE start_version > prev_end) AS gaps, count(*) FILTER (WHERE start_version < prev_end) AS overlaps,
        arg_min(start_version, batch_id) AS first_version, max(end_version) AS position FROM l GROUP BY consumer)
SELECT s.consumer, coalesce(g.batches, 0) AS batches, s.stored - ds.dn AS repeated_rows, coalesce(g.gaps, 0) AS gaps,
  coalesce(g.overlaps, 0) AS overlaps, g.first_version, g.position, s.running
FROM s JOIN ds ON s.consumer = ds.consumer LEFT JOIN g ON s.consumer = g.consumer
