-- The feed, the first snapshot and the archive without the values of deleted orders.
WITH ev AS (
  SELECT order_id, 'insert' AS ct, 0::BIGINT AS v FROM source_orders
  UNION ALL
  SELECT order_id, _change_type, _commit_version FROM order_changes WHERE _change_type IN ('insert', 'update_postimage', 'delete')
), erased AS (
  SELECT order_id FROM ev WHERE order_id IS NOT NULL GROUP BY order_id
  HAVING max(v) > coalesce(max(v) FILTER (ct <> 'delete'), -1)
), rows AS (
  SELECT 'order_changes' AS stored_in, order_id, customer, region, amount, order_date,
    _change_type, _commit_version, _commit_timestamp, NULL::TIMESTAMP AS exported_at FROM order_changes
  UNION ALL
  SELECT 'source_orders', order_id, customer, region, amount, order_date, NULL, NULL, NULL, NULL FROM source_orders
  UNION ALL
  SELECT 'order_archive', order_id, customer, region, amount, order_date, NULL, NULL, NULL, exported_at FROM order_archive
)
SELECT stored_in, r.order_id,
  CASE WHEN e.order_id IS NULL THEN customer END, CASE WHEN e.order_id IS NULL THEN region END,
  CASE WHEN e.order_id IS NULL THEN amount END, CASE WHEN e.order_id IS NULL THEN order_date END,
  _change_type, _commit_version, _commit_timestamp, exported_at
FROM rows r LEFT JOIN erased e ON r.order_id = e.order_id
WHERE stored_in <> 'order_archive' OR e.order_id IS NULL
