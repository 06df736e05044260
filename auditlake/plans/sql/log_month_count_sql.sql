SELECT count(*) AS n FROM audit_log WHERE year = '2026' AND month = '02'
