-- Net effect per order between two versions: insert, delete or update.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH a AS (
  SELECT order_id, customer, region, amount, order_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY v DESC, (ct <> 'delete') DESC,
    amount DESC NULLS LAST, customer DESC NULLS LAST, region DESC NULLS LAST, order_date DESC NULLS LAST) AS rn FROM (
      SELECT order_id, customer, region, amount, order_date, 'insert' AS ct, 0::BIGINT AS v
      FROM source_orders WHERE order_id IS NOT NULL AND 0 <= coalesce((8388608), -1)
      UNION ALL
      SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version FROM order_changes
      WHERE order_id IS NOT NULL AND _change_type IN ('insert', 'update_postimage', 'delete')
        AND _commit_version <= (8388608)
    )
  ) WHERE rn = 1 AND ct <> 'delete'
), b AS (
  SELECT order_id, customer, region, amount, order_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY v DESC, (ct <> 'delete') DESC,
    amount DESC NULLS LAST, customer DESC NULLS LAST, region DESC NULLS LAST, order_date DESC NULLS LAST) AS rn FROM (
      SELECT order_id, customer, region, amount, order_date, 'insert' AS ct, 0::BIGINT AS v
      FROM source_orders WHERE order_id IS NOT NULL AND 0 <= coalesce((25165824), -1)
      UNION ALL
      SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version FROM order_changes
      WHERE order_id IS NOT NULL AND _change_type IN ('insert', 'update_postimage', 'delete')
        AND _commit_version <= (25165824)
    )
  ) WHERE rn = 1 AND ct <> 'delete'
)
SELECT coalesce(b.order_id, a.order_id) AS order_id,
  CASE WHEN a.order_id IS NULL THEN 'insert' WHEN b.order_id IS NULL THEN 'delete' ELSE 'update' END AS net_change,
  CASE WHEN b.order_id IS NULL THEN a.customer ELSE b.customer END AS customer,
  CASE WHEN b.order_id IS NULL THEN a.region ELSE b.region END AS region,
  CASE WHEN b.order_id IS NULL THEN a.amount ELSE b.amount END AS amount,
  CASE WHEN b.order_id IS NULL THEN a.order_date ELSE b.order_date END AS order_date
FROM a FULL OUTER JOIN b ON a.order_id = b.order_id
WHERE a.order_id IS NULL OR b.order_id IS NULL
   OR a.customer IS DISTINCT FROM b.customer OR a.region IS DISTINCT FROM b.region
   OR a.amount IS DISTINCT FROM b.amount OR a.order_date IS DISTINCT FROM b.order_date
