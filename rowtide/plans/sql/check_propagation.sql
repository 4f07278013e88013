-- Per consumer and check: does its target match the source at its position?
-- DuckDB over views named like the tables; a test compares the job with it.
WITH s AS (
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
), a AS (
  SELECT order_id, customer, region, amount, order_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY v DESC, (ct <> 'delete') DESC,
    amount DESC NULLS LAST, customer DESC NULLS LAST, region DESC NULLS LAST, order_date DESC NULLS LAST) AS rn FROM (
      SELECT order_id, customer, region, amount, order_date, 'insert' AS ct, 0::BIGINT AS v
      FROM source_orders WHERE order_id IS NOT NULL AND 0 <= coalesce((SELECT max(end_version) FROM consumer_batches WHERE consumer = 'enriched_orders'), -1)
      UNION ALL
      SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version FROM order_changes
      WHERE order_id IS NOT NULL AND _change_type IN ('insert', 'update_postimage', 'delete')
        AND _commit_version <= (SELECT max(end_version) FROM consumer_batches WHERE consumer = 'enriched_orders')
    )
  ) WHERE rn = 1 AND ct <> 'delete'
), b AS (
  SELECT order_id, customer, region, amount, order_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY v DESC, (ct <> 'delete') DESC,
    amount DESC NULLS LAST, customer DESC NULLS LAST, region DESC NULLS LAST, order_date DESC NULLS LAST) AS rn FROM (
      SELECT order_id, customer, region, amount, order_date, 'insert' AS ct, 0::BIGINT AS v
      FROM source_orders WHERE order_id IS NOT NULL AND 0 <= coalesce((SELECT max(end_version) FROM consumer_batches WHERE consumer = 'order_lines'), -1)
      UNION ALL
      SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version FROM order_changes
      WHERE order_id IS NOT NULL AND _change_type IN ('insert', 'update_postimage', 'delete')
        AND _commit_version <= (SELECT max(end_version) FROM consumer_batches WHERE consumer = 'order_lines')
    )
  ) WHERE rn = 1 AND ct <> 'delete'
),
n AS (SELECT
  (SELECT count(*) FROM s) AS src, (SELECT count(*) FROM a) AS a_rows, (SELECT count(*) FROM b) AS b_orders,
  (SELECT count(*) FROM a WHERE order_id NOT IN (SELECT order_id FROM s)) AS a_orphan,
  (SELECT count(*) FROM s WHERE order_id NOT IN (SELECT order_id FROM a)) AS a_missing,
  (SELECT count(*) FROM s JOIN a ON s.order_id = a.order_id WHERE s.amount IS DISTINCT FROM a.amount) AS a_differs,
  (SELECT count(*) FROM b WHERE order_id NOT IN (SELECT order_id FROM s)) AS b_orphan,
  (SELECT count(*) FROM s WHERE order_id NOT IN (SELECT order_id FROM b)) AS b_missing,
  (SELECT count(*) FROM s JOIN b ON s.order_id = b.order_id
     WHERE round(s.amount * 0.5, 2) IS DISTINCT FROM round(b.amount * 0.5, 2)) AS b_differs)
SELECT consumer, check_name, expected::BIGINT AS expected, actual::BIGINT AS actual, expected = actual AS passed FROM (
  SELECT 'enriched_orders' AS consumer, 'rows' AS check_name, src AS expected, a_rows AS actual FROM n UNION ALL
  SELECT 'enriched_orders', 'orphan', 0, a_orphan FROM n UNION ALL
  SELECT 'enriched_orders', 'missing', 0, a_missing FROM n UNION ALL
  SELECT 'enriched_orders', 'differs', 0, a_differs FROM n UNION ALL
  SELECT 'order_lines', 'rows', 2 * src, 2 * b_orders FROM n UNION ALL
  SELECT 'order_lines', 'orphan', 0, 2 * b_orphan FROM n UNION ALL
  SELECT 'order_lines', 'missing', 0, 2 * b_missing FROM n UNION ALL
  SELECT 'order_lines', 'differs', 0, 2 * b_differs FROM n)
