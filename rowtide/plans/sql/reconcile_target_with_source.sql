-- Row-level differences between consumer A's target and the current source.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH s AS (
  SELECT order_id, customer, region, amount, order_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY v DESC, (ct <> 'delete') DESC,
    amount DESC NULLS LAST, customer DESC NULLS LAST, region DESC NULLS LAST, order_date DESC NULLS LAST) AS rn FROM (
      SELECT order_id, customer, region, amount, order_date, 'insert' AS ct, 0::BIGINT AS v
      FROM source_orders WHERE order_id IS NOT NULL AND 0 <= coalesce((SELECT max(_commit_version) FROM order_changes), -1)
      UNION ALL
      SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version FROM order_changes
      WHERE order_id IS NOT NULL AND _change_type IN ('insert', 'update_postimage', 'delete')
        AND _commit_version <= (SELECT max(_commit_version) FROM order_changes)
    )
  ) WHERE rn = 1 AND ct <> 'delete'
), a AS (
  SELECT order_id, customer, region, amount, order_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY v DESC, (ct <> 'delete') DESC,
    amount DESC NULLS LAST, customer DESC NULLS LAST, region DESC NULLS LAST, order_date DESC NULLS LAST) AS rn FROM (
      SELECT order_id, customer, region, amount, order_date, 'insert' AS ct, 0::BIGINT AS v
      FROM source_orders WHERE order_id IS NOT NULL AND 0 <= coalesce((SELECT max(end_version) FROM consumer_batches WHERE consumer = 'enriched_orders'), -1)
      UNION ALL
      SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version FROM order_changes
      WHERE order_id IS NOT NULL AND _change_type IN ('insert', 'update_postimage', 'delete')
        AND _commit_version <= (SELECT max(end_version) FROM consumer_batches WHERE consumer = 'enriched_orders')
    )
  ) WHERE rn = 1 AND ct <> 'delete'
)
SELECT coalesce(s.order_id, a.order_id) AS order_id,
  CASE WHEN s.order_id IS NULL THEN 'orphan' WHEN a.order_id IS NULL THEN 'missing' ELSE 'differs' END AS issue,
  s.amount AS source_amount, a.amount AS target_amount
FROM s FULL OUTER JOIN a ON s.order_id = a.order_id
WHERE s.order_id IS NULL OR a.order_id IS NULL OR s.customer IS DISTINCT FROM a.customer OR s.region IS DISTINCT FROM a.region
  OR s.amount IS DISTINCT FROM a.amount OR s.order_date IS DISTINCT FROM a.order_date
