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
)
SELECT t.order_id, t.line_number, count(*) AS stored_rows, any_value(s._commit_version) AS deleted_version
FROM order_lines_target t
LEFT JOIN state s USING (order_id)
WHERE s._change_type IS NULL OR s._change_type = 'delete'
GROUP BY t.order_id, t.line_number
