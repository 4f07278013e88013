-- Every state that an order has had, with the versions between which it held.
WITH ev AS (
  SELECT order_id, customer, region, amount, order_date, 'insert' AS ct, 0::BIGINT AS v FROM source_orders
  UNION ALL
  SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version FROM order_changes
  WHERE _change_type IN ('insert', 'update_postimage', 'delete')
), counted AS (
  SELECT * FROM ev WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, v ORDER BY (ct <> 'delete') DESC,
    amount DESC NULLS LAST, customer DESC NULLS LAST, region DESC NULLS LAST, order_date DESC NULLS LAST) = 1
), periods AS (
  SELECT *, lead(v) OVER (PARTITION BY order_id ORDER BY v) AS valid_to FROM counted
)
SELECT order_id, customer, region, amount, order_date, v AS valid_from, valid_to FROM periods WHERE ct <> 'delete'
