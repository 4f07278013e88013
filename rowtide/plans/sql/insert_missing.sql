-- Restore archived orders absent from the keyed table, one insert each.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH x AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, amount DESC NULLS LAST,
      customer DESC NULLS LAST, region DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
    FROM order_archive WHERE order_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT order_id, customer, region, amount, order_date, 'insert' AS _change_type, 1::BIGINT AS _commit_version
FROM x WHERE order_id NOT IN (SELECT order_id FROM source_orders WHERE order_id IS NOT NULL)
