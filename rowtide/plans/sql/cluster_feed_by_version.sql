SELECT _commit_version // 1048576 AS version_group, count(*) AS events,
    min(_commit_version) AS first_version, max(_commit_version) AS last_version
FROM order_changes
GROUP BY 1
