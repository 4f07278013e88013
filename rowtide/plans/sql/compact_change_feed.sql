-- The feed with one event per order up to the horizon, and all events above it.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH h AS (
  SELECT min(p) AS horizon FROM (SELECT coalesce(max(end_version), min(start_version)) AS p FROM consumer_batches GROUP BY consumer)
), f AS (
  SELECT c.*, coalesce(_commit_version > horizon, true) OR order_id IS NULL
    OR _change_type NOT IN ('insert', 'update_preimage', 'update_postimage', 'delete') AS stays
  FROM order_changes c, h
)
SELECT * EXCLUDE stays FROM f WHERE stays
UNION ALL
SELECT * EXCLUDE stays FROM f WHERE NOT stays AND _change_type <> 'update_preimage'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _commit_version DESC, (_change_type <> 'delete') DESC, amount DESC NULLS LAST,
  customer DESC NULLS LAST, region DESC NULLS LAST, order_date DESC NULLS LAST, _change_type) = 1
