-- Per consumer: currently deleted orders it has applied, those still pending, and the oldest
-- pending delete version.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH ev AS (
  SELECT order_id, customer, region, amount, order_date, 'insert' AS ct, 0::BIGINT AS v FROM source_orders WHERE order_id IS NOT NULL
  UNION ALL
  SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version FROM order_changes
  WHERE order_id IS NOT NULL AND _change_type IN ('insert', 'update_postimage', 'delete')
), w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY v DESC, (ct <> 'delete') DESC,
    amount DESC NULLS LAST, customer DESC NULLS LAST, region DESC NULLS LAST, order_date DESC NULLS LAST) AS rn FROM ev) WHERE rn = 1
), d AS (SELECT v AS deleted_version FROM w WHERE ct = 'delete'),
p AS (SELECT consumer, max(end_version) AS position FROM consumer_batches GROUP BY consumer)
SELECT p.consumer, count(d.deleted_version) AS deleted_orders,
  count(*) FILTER (WHERE d.deleted_version <= p.position) AS propagated,
  count(*) FILTER (WHERE d.deleted_version IS NOT NULL AND (p.position IS NULL OR d.deleted_version > p.position)) AS pending,
  min(d.deleted_version) FILTER (WHERE p.position IS NULL OR d.deleted_version > p.position) AS oldest_pending_version
FROM p LEFT JOIN d ON true
GROUP BY p.consumer
