-- Wrong lines of the stored line table.
-- DuckDB over views named like the tables; a test compares the job with it.
WITH state AS (
    SELECT order_id, _change_type, _commit_version, customer, region, amount
    FROM (
        SELECT order_id, customer, region, amount, order_date, 'insert' AS _change_type, 0 AS _commit_version
        FROM source_orders
        UNION ALL
        SELECT order_id, customer, region, amount, order_date, _change_type, _commit_version
        FROM order_changes
        WHERE _commit_version <= (SELECT max(end_version) FROM consumer_batches WHERE consumer = 'order_lines')
    )
    WHERE order_id IS NOT NULL AND _change_type IN ('insert', 'update_postimage', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY _commit_version DESC, _change_type = 'delete', amount DESC NULLS LAST, customer DESC NULLS LAST,
            region DESC NULLS LAST, order_date DESC NULLS LAST
    ) = 1
),
expected AS (
    SELECT order_id, line_number, customer, region,
        CAST(sign(amount) * ((CAST(abs(amount) * 100 AS BIGINT) + 1) // 2) / 100.0 AS DECIMAL(12, 2)) AS line_amount
    FROM state, (VALUES (1), (2)) n(line_number)
    WHERE _change_type <> 'delete'
)
SELECT coalesce(t.order_id, e.order_id) AS order_id, coalesce(t.line_number, e.line_number) AS line_number,
    CASE
        WHEN any_value(e.order_id) IS NULL THEN 'extra'
        WHEN any_value(t.order_id) IS NULL THEN 'missing'
        WHEN bool_or(t.customer IS DISTINCT FROM e.customer OR t.region IS DISTINCT FROM e.region
            OR t.line_amount IS DISTINCT FROM e.line_amount) THEN 'altered'
        WHEN count(*) > 1 THEN 'repeated'
    END AS issue,
    any_value(e.customer) AS customer, any_value(e.region) AS region, any_value(e.line_amount) AS line_amount
FROM order_lines_target t
FULL JOIN expected e ON t.order_id = e.order_id AND t.line_number = e.line_number
GROUP BY 1, 2
HAVING issue IS NOT NULL
