-- What the two consumers have stored after they read all there is.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH ev AS (
  SELECT order_id, customer, region, amount, order_date, 'insert' AS ct, 0::BIGINT AS v FROM source_orders WHERE order_id IS NOT NULL
  UNION ALL
  SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version FROM order_changes
  WHERE order_id IS NOT NULL AND _change_type IN ('insert', 'update_postimage', 'delete')
), w AS (
  SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY v DESC, (ct <> 'delete') DESC,
    amount DESC NULLS LAST, customer DESC NULLS LAST, region DESC NULLS LAST, order_date DESC NULLS LAST) = 1
), k AS (SELECT count(*) FILTER (WHERE ct <> 'delete') AS live, count(*) FILTER (WHERE ct = 'delete') AS deleted FROM w
), a AS (
  SELECT 0 AS v, order_id, 'insert' AS ct FROM source_orders UNION ALL SELECT _commit_version, order_id, _change_type FROM order_changes
), e AS (
  SELECT max(v) AS position, count(*) AS events, count(*) FILTER (WHERE order_id IS NULL
    OR ct NOT IN ('insert', 'update_preimage', 'update_postimage', 'delete')) AS bad FROM a
)
SELECT c.name, position, live * c.n, deleted * c.n, events, bad, live * c.n, 0
FROM k, e, (VALUES ('enriched_orders', 1), ('order_lines', 2)) c(name, n)
