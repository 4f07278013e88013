-- Net requested amount change per order, with counts of requests.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH a AS (SELECT DISTINCT * FROM amount_adjustments WHERE order_id IS NOT NULL)
SELECT order_id, count(DISTINCT adjustment_id) AS adjustments, sum(delta)::DECIMAL(22,2) AS total_delta,
  count(*) FILTER (WHERE delta IS NULL) AS null_deltas, min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM a GROUP BY order_id
