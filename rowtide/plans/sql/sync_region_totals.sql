-- Live orders and their amount per region, as stored.
WITH ev AS (
  SELECT order_id, customer, region, amount, order_date, 'insert' AS ct, 0::BIGINT AS v FROM source_orders
  UNION ALL
  SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version FROM order_changes
  WHERE _change_type IN ('insert', 'update_postimage', 'delete')
), newest AS (
  SELECT * FROM ev WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY v DESC, (ct <> 'delete') DESC,
    amount DESC NULLS LAST, customer DESC NULLS LAST, region DESC NULLS LAST, order_date DESC NULLS LAST) = 1
)
SELECT region, count(*) AS orders, sum(amount)::DECIMAL(22,2) AS total_amount FROM newest WHERE ct <> 'delete' GROUP BY region
