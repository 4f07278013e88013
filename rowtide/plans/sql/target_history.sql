WITH flags AS (
    SELECT order_id, version, max(live) AS live
    FROM (
        SELECT order_id, 0 AS version, 1 AS live FROM source_orders
        UNION ALL
        SELECT order_id, _commit_version, CAST(_change_type <> 'delete' AS INT) FROM order_changes
        WHERE _change_type IN ('insert', 'update_postimage', 'delete')
    )
    WHERE order_id IS NOT NULL
    GROUP BY order_id, version
),
steps AS (
    SELECT version, live - lag(live, 1, 0) OVER (PARTITION BY order_id ORDER BY version) AS step FROM flags
),
totals AS (
    SELECT version, sum(sum(step)) OVER (ORDER BY version) AS orders FROM steps GROUP BY version
),
batches AS (
    SELECT *, max(end_version) OVER (PARTITION BY consumer ORDER BY batch_id) AS position
    FROM (SELECT DISTINCT * FROM consumer_batches WHERE end_version IS NOT NULL)
)
SELECT consumer, batch_id, end_version, committed_at,
    CAST(coalesce(orders, 0) * CASE WHEN consumer = 'order_lines' THEN 2 ELSE 1 END AS BIGINT) AS target_rows
FROM batches ASOF LEFT JOIN totals ON batches.position >= totals.version
