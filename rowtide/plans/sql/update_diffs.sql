-- Old and new amount and region side by side for every update in the feed.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH d AS (SELECT DISTINCT order_id, customer, region, amount, order_date, _change_type, _commit_version, _commit_timestamp FROM order_changes WHERE order_id IS NOT NULL),
pre AS (
  SELECT order_id, _commit_version, CASE WHEN count(*) = 1 THEN max(amount) END AS old_amount,
    CASE WHEN count(*) = 1 THEN max(region) END AS old_region
  FROM d WHERE _change_type = 'update_preimage' GROUP BY order_id, _commit_version
)
SELECT p.order_id, p._commit_version, pre.old_amount, p.amount AS new_amount,
  (p.amount - pre.old_amount)::DECIMAL(13,2) AS amount_change, pre.old_region, p.region AS new_region,
  pre.old_region IS DISTINCT FROM p.region AS region_changed
FROM d p LEFT JOIN pre ON p.order_id = pre.order_id AND p._commit_version = pre._commit_version
WHERE p._change_type = 'update_postimage'
