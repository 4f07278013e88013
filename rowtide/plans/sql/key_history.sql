-- Full change history of the orders named in accepted trace requests.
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
),
d AS (SELECT DISTINCT order_id, customer, region, amount, order_date, _change_type, _commit_version, _commit_timestamp FROM order_changes WHERE order_id IN (SELECT order_id FROM sel))
SELECT order_id,
  row_number() OVER (PARTITION BY order_id ORDER BY _commit_version,
    CASE _change_type WHEN 'insert' THEN 0 WHEN 'update_preimage' THEN 1 WHEN 'update_postimage' THEN 2 WHEN 'delete' THEN 3 ELSE 4 END,
    amount NULLS FIRST, customer NULLS FIRST, region NULLS FIRST, order_date NULLS FIRST) AS seq,
  customer, region, amount, order_date, _change_type, _commit_version, _commit_timestamp
FROM d
