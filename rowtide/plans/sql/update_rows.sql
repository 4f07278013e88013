-- Apply requested amount adjustments as one commit of pre- and post-images.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH a AS (
  SELECT order_id, sum(delta) AS total FROM (SELECT DISTINCT ON (adjustment_id) * FROM amount_adjustments
    WHERE order_id IS NOT NULL AND delta IS NOT NULL ORDER BY adjustment_id) GROUP BY order_id
), u AS (SELECT s.*, a.total FROM source_orders s JOIN a ON s.order_id = a.order_id)
SELECT order_id, customer, region, amount, order_date, 'update_preimage' AS _change_type, 1::BIGINT AS _commit_version FROM u
UNION ALL
SELECT order_id, customer, region, (amount + total)::DECIMAL(12,2), order_date, 'update_postimage', 1::BIGINT FROM u
