-- Per version and change type in consumer A's ledger: events and ten smallest ids.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH led AS (
  SELECT order_id, 0::BIGINT AS version, 'insert' AS change FROM source_orders
  UNION ALL
  SELECT order_id, _commit_version, _change_type FROM order_changes WHERE _commit_version <= (SELECT max(end_version) FROM consumer_batches WHERE consumer = 'enriched_orders')
), summ AS (
  SELECT g.version, g.change, g.events, coalesce(s.sample_ids, []::BIGINT[]) AS sample_ids FROM
    (SELECT version, change, count(*) AS events FROM led GROUP BY version, change) g
    LEFT JOIN (SELECT version, change, list(order_id ORDER BY order_id) AS sample_ids FROM (
      SELECT *, row_number() OVER (PARTITION BY version, change ORDER BY order_id) AS rn FROM led WHERE order_id IS NOT NULL
    ) WHERE rn <= 10 GROUP BY version, change) s
    ON g.version = s.version AND g.change IS NOT DISTINCT FROM s.change
) SELECT version, change, events, sample_ids FROM summ
