SELECT batch_id, count(DISTINCT seq) AS records, count(*) AS row_count, count(*) - count(DISTINCT seq) AS extra_rows
FROM change_records GROUP BY batch_id HAVING count(*) > count(DISTINCT seq)
