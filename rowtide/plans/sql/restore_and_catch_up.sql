-- Reset without a full refresh: restore missing orders, mark a baseline, catch up.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH x AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, amount DESC NULLS LAST,
      customer DESC NULLS LAST, region DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
    FROM order_archive WHERE order_id IS NOT NULL
  ) WHERE rn = 1
), cur AS (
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
)
SELECT order_id, customer, region, amount, order_date, 'insert' AS _change_type, (SELECT max(_commit_version) FROM order_changes) + 1 AS _commit_version
FROM x WHERE order_id NOT IN (SELECT order_id FROM cur)
