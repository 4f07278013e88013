-- Line rows per traced order in consumer B's target (orders with lines only).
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
)
SELECT b.order_id, 2::BIGINT AS lines FROM b JOIN sel ON b.order_id = sel.order_id
