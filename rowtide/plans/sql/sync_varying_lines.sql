-- One to three lines for every live order, by its amount.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH ev AS (
  SELECT order_id, customer, region, amount, order_date, 'insert' AS ct, 0::BIGINT AS v FROM source_orders WHERE order_id IS NOT NULL
  UNION ALL
  SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version FROM order_changes
  WHERE order_id IS NOT NULL AND _change_type IN ('insert', 'update_postimage', 'delete')
), w AS (
  SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY v DESC, (ct <> 'delete') DESC,
    amount DESC NULLS LAST, customer DESC NULLS LAST, region DESC NULLS LAST, order_date DESC NULLS LAST) = 1
), n AS (
  SELECT *, CASE WHEN amount IS NULL OR amount <= 100 THEN 1 WHEN amount <= 1000 THEN 2 ELSE 3 END AS lines FROM w WHERE ct <> 'delete'
)
SELECT order_id, unnest(range(1, lines + 1))::INTEGER AS line_number, customer, region,
  (sign(amount) * (((abs(amount) * 100)::BIGINT * 2 + lines) // (2 * lines)) / 100.0)::DECIMAL(12, 2) AS line_amount
FROM n
