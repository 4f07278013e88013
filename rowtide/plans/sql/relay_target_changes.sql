-- What each committed batch of enriched_orders changed in its target.
WITH ends AS (
  SELECT batch_id, max(end_version) AS e FROM consumer_batches
  WHERE consumer = 'enriched_orders' AND end_version IS NOT NULL GROUP BY batch_id
), positions AS (
  SELECT batch_id, max(e) OVER (ORDER BY batch_id) AS p FROM ends
), steps AS (
  SELECT p, min(batch_id) AS batch_id FROM positions GROUP BY p
), ev AS (
  SELECT order_id, customer, region, amount, order_date, 'insert' AS ct, 0::BIGINT AS v FROM source_orders
  UNION ALL
  SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version FROM order_changes
  WHERE _change_type IN ('insert', 'update_postimage', 'delete')
), states AS (
  SELECT ev.*, steps.batch_id FROM ev ASOF JOIN steps ON ev.v <= steps.p WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, steps.batch_id ORDER BY v DESC, (ct <> 'delete') DESC,
    amount DESC NULLS LAST, customer DESC NULLS LAST, region DESC NULLS LAST, order_date DESC NULLS LAST) = 1
), pairs AS (
  SELECT batch_id, order_id, ct <> 'delete' AS live, {c: customer, r: region, a: amount, d: order_date} AS new,
    coalesce(lag(ct <> 'delete') OVER w, false) AS was_live,
    lag({c: customer, r: region, a: amount, d: order_date}) OVER w AS old
  FROM states WINDOW w AS (PARTITION BY order_id ORDER BY batch_id)
), changed AS (
  SELECT batch_id, order_id,
    CASE WHEN live AND NOT was_live THEN 'insert' WHEN was_live AND NOT live THEN 'delete' ELSE 'update' END AS change,
    CASE WHEN live THEN new ELSE old END AS x
  FROM pairs
  WHERE live <> was_live OR live AND (new.c IS DISTINCT FROM old.c OR new.r IS DISTINCT FROM old.r
    OR new.a IS DISTINCT FROM old.a OR new.d IS DISTINCT FROM old.d)
)
SELECT batch_id, order_id, change, x.c AS customer, x.r AS region, x.a AS amount, x.d AS order_date,
  round(x.a * 1.10, 2)::DECIMAL(12,2) AS amount_with_tax
FROM changed
