WITH calls AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, start_time ORDER BY end_time DESC) AS rn FROM audit_log
  ) WHERE rn = 1
)
SELECT source_ip, count(*) AS calls, count(DISTINCT CASE WHEN (device_id IS NOT NULL AND device_id <> '') THEN device_id END) AS devices,
  min(CASE WHEN (start_time IS NOT NULL AND start_time <> '') THEN start_time END) AS first_start,
  max(CASE WHEN (start_time IS NOT NULL AND start_time <> '') THEN start_time END) AS last_start
FROM calls WHERE source_ip <> '' GROUP BY source_ip
