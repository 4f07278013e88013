-- Keys the console inspects: traced keys plus the 15 smallest source keys.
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
) SELECT order_id, focused FROM focus
