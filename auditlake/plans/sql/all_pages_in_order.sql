SELECT CAST((pos - 1) // 200 + 1 AS INTEGER) AS page, CAST((pos - 1) % 200 + 1 AS INTEGER) AS rank, id, start_time, end_time FROM (
  SELECT id, start_time, end_time, row_number() OVER (ORDER BY start_time DESC, id DESC) AS pos
  FROM audit_log WHERE start_time >= '2026-02-01' AND start_time < '2026-03-01')
