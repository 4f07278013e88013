-- Apply operator delete requests in order; one delete event per removed order.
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
), removed AS (
  SELECT f.request_id, c.* FROM cur c JOIN firstc f ON c.order_id = f.order_id
),
acting AS (
  SELECT r.request_id, (SELECT max(_commit_version) FROM order_changes) + row_number() OVER (ORDER BY k.requested_at, r.request_id) AS version
  FROM (SELECT DISTINCT request_id FROM removed) r JOIN key_requests k ON r.request_id = k.request_id
)
SELECT m.request_id, m.order_id, m.customer, m.region, m.amount, m.order_date, 'delete' AS _change_type, a.version AS _commit_version
FROM removed m JOIN acting a ON m.request_id = a.request_id
