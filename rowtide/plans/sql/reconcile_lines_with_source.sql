-- Line-level differences between consumer B's target and the lines the source implies.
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
), b AS (
  SELECT order_id, customer, region, amount, order_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY v DESC, (ct <> 'delete') DESC,
    amount DESC NULLS LAST, customer DESC NULLS LAST, region DESC NULLS LAST, order_date DESC NULLS LAST) AS rn FROM (
      SELECT order_id, customer, region, amount, order_date, 'insert' AS ct, 0::BIGINT AS v
      FROM source_orders WHERE order_id IS NOT NULL AND 0 <= coalesce((SELECT max(end_version) FROM consumer_batches WHERE consumer = 'order_lines'), -1)
      UNION ALL
      SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version FROM order_changes
      WHERE order_id IS NOT NULL AND _change_type IN ('insert', 'update_postimage', 'delete')
        AND _commit_version <= (SELECT max(end_version) FROM consumer_batches WHERE consumer = 'order_lines')
    )
  ) WHERE rn = 1 AND ct <> 'delete'
),
e AS (SELECT order_id, l.n::INTEGER AS line_number, customer, region, round(amount * 0.5, 2)::DECIMAL(12,2) AS line_amount FROM s, (SELECT unnest([1, 2]) AS n) l),
t AS (SELECT order_id, l.n::INTEGER AS line_number, customer, region, round(amount * 0.5, 2)::DECIMAL(12,2) AS line_amount FROM b, (SELECT unnest([1, 2]) AS n) l)
SELECT coalesce(e.order_id, t.order_id) AS order_id, coalesce(e.line_number, t.line_number) AS line_number,
  CASE WHEN e.order_id IS NULL THEN 'stale' WHEN t.order_id IS NULL THEN 'missing' ELSE 'differs' END AS issue
FROM e FULL OUTER JOIN t ON e.order_id = t.order_id AND e.line_number = t.line_number
WHERE e.order_id IS NULL OR t.order_id IS NULL OR e.customer IS DISTINCT FROM t.customer OR e.region IS DISTINCT FROM t.region
  OR e.line_amount IS DISTINCT FROM t.line_amount
