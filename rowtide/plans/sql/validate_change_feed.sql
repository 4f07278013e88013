-- Quarantine list: feed rows a consumer must not apply or must treat with care.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH f AS (SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version, _commit_timestamp, row_number() OVER () AS rid FROM order_changes),
e AS (
  SELECT *, CASE WHEN order_id IS NULL THEN 'null_key'
    WHEN _change_type IS NULL OR _change_type NOT IN ('insert', 'update_preimage', 'update_postimage', 'delete') THEN 'bad_change_type' END AS reason
  FROM f
), rest AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, customer, region, amount, order_date, _change_type, _commit_version, _commit_timestamp ORDER BY rid) AS copy FROM e WHERE reason IS NULL
), d AS (SELECT * FROM rest WHERE copy = 1),
pre AS (SELECT DISTINCT order_id, _commit_version FROM d WHERE _change_type = 'update_preimage'),
firstset AS (SELECT order_id, min(_commit_version) AS v FROM d WHERE _change_type IN ('insert', 'update_postimage') GROUP BY order_id)
SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version, _commit_timestamp, reason FROM e WHERE reason IS NOT NULL
UNION ALL
SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version, _commit_timestamp, 'repeat' FROM rest WHERE copy > 1
UNION ALL
SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version, _commit_timestamp, 'missing_preimage' FROM d WHERE _change_type = 'update_postimage'
  AND NOT EXISTS (SELECT 1 FROM pre WHERE pre.order_id = d.order_id AND pre._commit_version = d._commit_version)
UNION ALL
SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version, _commit_timestamp, 'unknown_key_delete' FROM d WHERE _change_type = 'delete'
  AND order_id NOT IN (SELECT order_id FROM source_orders WHERE order_id IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM firstset fs WHERE fs.order_id = d.order_id AND fs.v < d._commit_version)
