SELECT DISTINCT * EXCLUDE (year, month, day),
  CASE WHEN (regexp_matches(start_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(start_time, 1, 4) <> '0000' AND try_strptime(substr(start_time, 1, 10), '%Y-%m-%d') IS NOT NULL) THEN substr(start_time, 1, 4) ELSE year END AS year,
  CASE WHEN (regexp_matches(start_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(start_time, 1, 4) <> '0000' AND try_strptime(substr(start_time, 1, 10), '%Y-%m-%d') IS NOT NULL) THEN substr(start_time, 6, 2) ELSE month END AS month,
  CASE WHEN (regexp_matches(start_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(start_time, 1, 4) <> '0000' AND try_strptime(substr(start_time, 1, 10), '%Y-%m-%d') IS NOT NULL) THEN substr(start_time, 9, 2) ELSE day END AS day
FROM audit_log
