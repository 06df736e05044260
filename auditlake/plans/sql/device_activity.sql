WITH calls AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, start_time ORDER BY end_time DESC) AS rn FROM audit_log
  ) WHERE rn = 1
)
SELECT device_id, count(*) AS calls, count(DISTINCT CASE WHEN (session_id IS NOT NULL AND session_id <> '') THEN session_id END) AS sessions,
  min(CASE WHEN (start_time IS NOT NULL AND start_time <> '') THEN start_time END) AS first_start,
  max(CASE WHEN (start_time IS NOT NULL AND start_time <> '') THEN start_time END) AS last_start,
  CAST(sum(total_tokens) AS BIGINT) AS total_tokens, count(DISTINCT model) AS models
FROM calls WHERE (device_id IS NOT NULL AND device_id <> '') GROUP BY device_id
