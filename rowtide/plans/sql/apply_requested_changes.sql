-- Delete requests and amount adjustments in the order they were made; the feed rows that they write.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH req AS (
  SELECT request_id, request_kind, ids, requested_at, string_split(ids, ',') AS toks FROM key_requests
), chk AS (
  SELECT *,
    CASE WHEN ids IS NULL THEN 'type'
         WHEN len(toks) < 1 OR len(toks) > 100
              OR NOT list_bool_and(list_transform(toks, lambda t: regexp_full_match(t, '[ \t\n\r\f\v]*[0-9]+[ \t\n\r\f\v]*'))) THEN 'format'
         WHEN NOT list_bool_and(list_transform(toks, lambda t: coalesce(TRY_CAST(regexp_extract(t, '[0-9]+') AS BIGINT) BETWEEN 1 AND 9999999999999, false))) THEN 'range'
    END AS reason
  FROM req
), parsed AS (
  SELECT request_id, request_kind, requested_at, reason,
    CASE WHEN reason IS NULL THEN list_sort(list_distinct(list_transform(toks, lambda t: TRY_CAST(regexp_extract(t, '[0-9]+') AS BIGINT)))) END AS keys
  FROM chk
), claims AS (
  SELECT request_id, requested_at, unnest(keys) AS order_id FROM parsed WHERE request_kind = 'delete' AND reason IS NULL
), firstc AS (
  SELECT order_id, arg_min(request_id, (requested_at, request_id)) AS request_id FROM claims GROUP BY order_id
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
), adjusted AS (
  SELECT a.*, c.customer, c.region, c.amount, c.order_date,
    sum(a.delta) OVER (PARTITION BY a.order_id ORDER BY a.requested_at, a.adjustment_id) AS total
  FROM (SELECT DISTINCT adjustment_id, order_id, delta, requested_at FROM amount_adjustments WHERE delta IS NOT NULL) a
  JOIN cur c ON c.order_id = a.order_id
  LEFT JOIN (SELECT f.order_id, k.requested_at FROM firstc f JOIN key_requests k ON k.request_id = f.request_id) d
    ON d.order_id = a.order_id
  WHERE d.requested_at IS NULL OR a.requested_at <= d.requested_at
), removed AS (
  SELECT f.request_id, c.* FROM cur c JOIN firstc f ON c.order_id = f.order_id
), acting AS (
  SELECT kind, id, (SELECT max(_commit_version) FROM order_changes) + row_number() OVER (ORDER BY requested_at, kind, id) AS version
  FROM (
    SELECT 0 AS kind, adjustment_id AS id, requested_at FROM adjusted
    UNION ALL
    SELECT 1, k.request_id, k.requested_at FROM key_requests k WHERE k.request_id IN (SELECT request_id FROM removed)
  )
)
SELECT v.version AS _commit_version, a.order_id, i.change AS _change_type, a.adjustment_id AS request_id, a.customer, a.region,
  CAST(a.amount + a.total - i.less * a.delta AS DECIMAL(12, 2)) AS amount, a.order_date
FROM adjusted a
JOIN acting v ON v.kind = 0 AND v.id = a.adjustment_id
CROSS JOIN (VALUES ('update_preimage', 1), ('update_postimage', 0)) i(change, less)
UNION ALL
SELECT v.version, r.order_id, 'delete', r.request_id, r.customer, r.region,
  CAST(r.amount + coalesce(s.total, 0) AS DECIMAL(12, 2)), r.order_date
FROM removed r
JOIN acting v ON v.kind = 1 AND v.id = r.request_id
LEFT JOIN (SELECT order_id, sum(delta) AS total FROM adjusted GROUP BY order_id) s ON s.order_id = r.order_id
