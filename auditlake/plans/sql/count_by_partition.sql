SELECT year, month, day, count(*) AS row_count FROM audit_log GROUP BY ALL
