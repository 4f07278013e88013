-- Orders in which consumers with expired unread events differ from the current table.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH ev AS (
  SELECT order_id, customer, region, amount, order_date, 'insert' AS ct, 0::BIGINT AS v FROM source_orders WHERE order_id IS NOT NULL
  UNION ALL
  SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version FROM order_changes
  WHERE order_id IS NOT NULL AND _change_type IN ('insert', 'update_postimage', 'delete')
), p AS (SELECT consumer, max(end_version) AS position FROM consumer_batches GROUP BY consumer
), b AS (
  SELECT * FROM p WHERE position < (SELECT max(_commit_version) FROM order_changes
    WHERE epoch(_commit_timestamp) < epoch(TIMESTAMP '2026-12-01 00:00:00'))
), held AS (
  SELECT * FROM b JOIN ev ON v <= position QUALIFY row_number() OVER (PARTITION BY consumer, order_id ORDER BY v DESC, (ct <> 'delete') DESC,
    amount DESC NULLS LAST, customer DESC NULLS LAST, region DESC NULLS LAST, order_date DESC NULLS LAST) = 1
), now AS (
  SELECT * FROM ev CROSS JOIN (SELECT consumer FROM b) QUALIFY row_number() OVER (PARTITION BY consumer, order_id ORDER BY v DESC, (ct <> 'delete') DESC,
    amount DESC NULLS LAST, customer DESC NULLS LAST, region DESC NULLS LAST, order_date DESC NULLS LAST) = 1
), o AS (SELECT * FROM held WHERE ct <> 'delete'), n AS (SELECT * FROM now WHERE ct <> 'delete')
SELECT coalesce(n.consumer, o.consumer) AS consumer, coalesce(n.order_id, o.order_id) AS order_id,
  CASE WHEN n.order_id IS NULL THEN 'delete' WHEN o.order_id IS NULL THEN 'insert' ELSE 'update' END AS correction,
  CASE WHEN n.order_id IS NULL THEN o.customer ELSE n.customer END AS customer,
  CASE WHEN n.order_id IS NULL THEN o.region ELSE n.region END AS region,
  CASE WHEN n.order_id IS NULL THEN o.amount ELSE n.amount END AS amount,
  CASE WHEN n.order_id IS NULL THEN o.order_date ELSE n.order_date END AS order_date
FROM n FULL JOIN o ON n.consumer = o.consumer AND n.order_id = o.order_id
WHERE n.order_id IS NULL OR o.order_id IS NULL
  OR (n.customer, n.region, n.amount, n.order_date) IS DISTINCT FROM (o.customer, o.region, o.amount, o.order_date)
