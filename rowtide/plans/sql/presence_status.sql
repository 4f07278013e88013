-- Status labels per inspected key from presence alone.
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
), sel AS (
  SELECT DISTINCT unnest(keys) AS order_id FROM parsed WHERE request_kind = 'trace' AND reason IS NULL
), samp AS (
  SELECT DISTINCT order_id FROM source_orders WHERE order_id IS NOT NULL ORDER BY order_id LIMIT 15
), focus AS (
  SELECT order_id, bool_or(f) AS focused FROM (
    SELECT order_id, true AS f FROM sel UNION ALL SELECT order_id, false FROM samp
  ) GROUP BY order_id
), s AS (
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
), trace AS (
  SELECT f.order_id, coalesce(s.customer, a.customer) AS customer, coalesce(s.region, a.region) AS region,
    coalesce(s.amount, a.amount) AS amount, s.order_id IS NOT NULL AS source_present, a.order_id IS NOT NULL AS a_present,
    CASE WHEN b.order_id IS NOT NULL THEN 2 ELSE 0 END::BIGINT AS b_lines
  FROM focus f LEFT JOIN s ON f.order_id = s.order_id LEFT JOIN a ON f.order_id = a.order_id LEFT JOIN b ON f.order_id = b.order_id
)
SELECT order_id, CASE WHEN source_present THEN 'Present' ELSE 'Removed' END AS source_label,
  CASE WHEN a_present AND source_present THEN 'Present' WHEN a_present THEN 'Pending delete' ELSE 'Absent' END AS a_label,
  CASE WHEN b_lines > 0 AND source_present THEN 'present' WHEN b_lines > 0 THEN 'stale' ELSE 'absent' END AS b_class
FROM trace
