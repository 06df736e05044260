WITH calls AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, start_time ORDER BY end_time DESC) AS rn FROM audit_log
  ) WHERE rn = 1
)
SELECT model, count(*) AS calls, count(*) FILTER (WHERE finish_reason IN ('max_tokens', 'error')) AS failed,
  CAST(count(*) FILTER (WHERE finish_reason IN ('max_tokens', 'error')) AS DOUBLE) / count(*) AS failure_rate
FROM calls GROUP BY model
