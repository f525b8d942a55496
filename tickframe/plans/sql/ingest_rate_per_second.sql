WITH u AS (SELECT DISTINCT * FROM tick_changes)
SELECT timezone('UTC', date_trunc('second', cluster_time)) AS second_start, count(*) AS inserts
FROM u WHERE operationType = 'insert' GROUP BY 1
