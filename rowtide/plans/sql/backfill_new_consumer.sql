-- A new consumer joining at a version: its ledger holds the live snapshot there as inserts, then
-- only later feed events.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH s AS (
  SELECT order_id, customer, region, amount, order_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY v DESC, (ct <> 'delete') DESC,
    amount DESC NULLS LAST, customer DESC NULLS LAST, region DESC NULLS LAST, order_date DESC NULLS LAST) AS rn FROM (
      SELECT order_id, customer, region, amount, order_date, 'insert' AS ct, 0::BIGINT AS v
      FROM source_orders WHERE order_id IS NOT NULL AND 0 <= coalesce((16777216), -1)
      UNION ALL
      SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version FROM order_changes
      WHERE order_id IS NOT NULL AND _change_type IN ('insert', 'update_postimage', 'delete')
        AND _commit_version <= (16777216)
    )
  ) WHERE rn = 1 AND ct <> 'delete'
)
SELECT order_id, customer, region, amount, order_date, 'insert' AS _change_type, 16777216::BIGINT AS _commit_version,
  (SELECT max(_commit_timestamp) FROM order_changes WHERE _commit_version <= 16777216) AS _commit_timestamp FROM s
UNION ALL
SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version, _commit_timestamp FROM order_changes WHERE _commit_version > 16777216
