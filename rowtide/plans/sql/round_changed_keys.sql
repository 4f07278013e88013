-- Orders changed since the last reset: round events, latest change, live now.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH r AS (
  SELECT * FROM order_changes WHERE order_id IS NOT NULL AND _commit_version > (SELECT baseline_version FROM round_markers ORDER BY reset_at DESC, marker_id DESC LIMIT 1)
), k AS (
  SELECT order_id, count(*) AS round_events, max(_commit_version) AS last_version FROM r GROUP BY order_id
), lc AS (
  SELECT order_id, _change_type AS last_change FROM (
    SELECT r.order_id, r._change_type, row_number() OVER (PARTITION BY r.order_id
      ORDER BY (r._change_type <> 'update_preimage') DESC, (r._change_type <> 'delete') DESC, r._change_type DESC) AS rn
    FROM r JOIN k ON r.order_id = k.order_id AND r._commit_version = k.last_version
  ) WHERE rn = 1
), ev AS (
  SELECT order_id, customer, region, amount, order_date, 'insert' AS ct, 0::BIGINT AS v FROM source_orders WHERE order_id IS NOT NULL
  UNION ALL
  SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version FROM order_changes
  WHERE order_id IS NOT NULL AND _change_type IN ('insert', 'update_postimage', 'delete')
), w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY v DESC, (ct <> 'delete') DESC,
    amount DESC NULLS LAST, customer DESC NULLS LAST, region DESC NULLS LAST, order_date DESC NULLS LAST) AS rn FROM ev) WHERE rn = 1
)
SELECT k.order_id, k.round_events, k.last_version, lc.last_change, coalesce(w.ct <> 'delete', false) AS live_now
FROM k JOIN lc ON k.order_id = lc.order_id LEFT JOIN w ON k.order_id = w.order_id
