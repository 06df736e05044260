WITH p AS (
  SELECT 'logs' AS kind, year, month, day, count(*) AS row_count FROM audit_log GROUP BY ALL
  UNION ALL
  SELECT 'rejects', year, month, day, count(*) FROM reject_log GROUP BY ALL),
a AS (SELECT *, CASE WHEN regexp_matches(concat_ws('-', year, month, day), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
          AND year <> '0000'
          THEN CAST(date_diff('day', try_strptime(concat_ws('-', year, month, day), '%Y-%m-%d'), DATE '2026-04-15') AS INTEGER) END AS age_days FROM p)
SELECT kind, year, month, day, row_count, age_days,
  coalesce(age_days >= CASE kind WHEN 'logs' THEN 90 ELSE 180 END, false) AS expired FROM a
