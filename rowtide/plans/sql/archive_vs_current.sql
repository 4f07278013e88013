-- What a restore from the archive would and would not bring back, per order.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH x AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, amount DESC NULLS LAST,
      customer DESC NULLS LAST, region DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
    FROM order_archive WHERE order_id IS NOT NULL
  ) WHERE rn = 1
), ev AS (
  SELECT order_id, customer, region, amount, order_date, 'insert' AS ct, 0::BIGINT AS v FROM source_orders WHERE order_id IS NOT NULL
  UNION ALL
  SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version FROM order_changes
  WHERE order_id IS NOT NULL AND _change_type IN ('insert', 'update_postimage', 'delete')
), w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY v DESC, (ct <> 'delete') DESC,
    amount DESC NULLS LAST, customer DESC NULLS LAST, region DESC NULLS LAST, order_date DESC NULLS LAST) AS rn FROM ev) WHERE rn = 1
), c AS (SELECT * FROM w WHERE ct <> 'delete')
SELECT x.order_id,
  CASE WHEN c.order_id IS NULL THEN 'missing'
       WHEN x.customer IS NOT DISTINCT FROM c.customer AND x.region IS NOT DISTINCT FROM c.region
        AND x.amount IS NOT DISTINCT FROM c.amount AND x.order_date IS NOT DISTINCT FROM c.order_date THEN 'same'
       ELSE 'edited' END AS status,
  x.amount AS archived_amount, c.amount AS current_amount
FROM x LEFT JOIN c ON x.order_id = c.order_id
