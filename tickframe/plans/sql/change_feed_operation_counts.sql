WITH u AS (SELECT DISTINCT * FROM tick_changes)
SELECT timezone('UTC', date_trunc('hour', cluster_time)) AS hour_start, operationType, count(*) AS events
FROM u GROUP BY 1, 2
