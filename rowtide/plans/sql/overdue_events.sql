WITH events AS (
    SELECT order_id, _commit_version, _change_type, min(_commit_timestamp) AS _commit_timestamp
    FROM order_changes
    GROUP BY ALL
),
commits AS (
    SELECT DISTINCT _commit_version, _commit_timestamp
    FROM events
    WHERE _commit_timestamp + INTERVAL 1 HOUR < (SELECT max(_commit_timestamp) FROM order_changes)
),
received AS (
    SELECT DISTINCT b.consumer, c._commit_version, c._commit_timestamp
    FROM commits c
    JOIN consumer_batches b ON b.start_version < c._commit_version AND c._commit_version <= b.end_version
    WHERE b.committed_at <= c._commit_timestamp + INTERVAL 1 HOUR
),
concerned AS (
    SELECT s.consumer, c.*
    FROM commits c
    JOIN (SELECT consumer, min(start_version) AS start FROM consumer_batches GROUP BY consumer) s
      ON s.start < c._commit_version
)
SELECT o.consumer, e.order_id, e._commit_version, e._change_type, e._commit_timestamp
FROM (SELECT * FROM concerned EXCEPT SELECT * FROM received) o
JOIN events e USING (_commit_version, _commit_timestamp)
