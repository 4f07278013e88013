-- Which derived order lines are live after every insert, update and delete.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH ev AS (
  SELECT order_id, customer, region, amount, 'insert' AS ct, 0::BIGINT AS v FROM source_orders
  UNION ALL
  SELECT order_id, customer, region, amount, _change_type, _commit_version FROM order_changes
), lines AS (
  SELECT order_id, l.line_number::INTEGER AS line_number, customer, region,
         round(amount * 0.5, 2)::DECIMAL(12,2) AS line_amount, ct, v
  FROM ev, (SELECT unnest([1, 2]) AS line_number) l
  WHERE order_id IS NOT NULL AND ct IN ('insert', 'update_postimage', 'delete')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, line_number ORDER BY v DESC, (ct <> 'delete') DESC,
         line_amount DESC NULLS LAST, customer DESC NULLS LAST, region DESC NULLS LAST) AS rn
  FROM lines
)
SELECT order_id, line_number, customer, region, line_amount FROM ranked WHERE rn = 1 AND ct <> 'delete'
