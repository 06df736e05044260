WITH calls AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, start_time ORDER BY end_time DESC) AS rn FROM audit_log
  ) WHERE rn = 1
),
per_tool AS (
  SELECT DISTINCT c.id, c.start_time, t.tool, c.finish_reason
  FROM calls c, unnest(c.tool_names) AS t(tool)
)
SELECT tool, count(*) AS calls,
  count(*) FILTER (WHERE finish_reason = 'error') AS errors,
  count(*) FILTER (WHERE finish_reason = 'max_tokens') AS max_tokens,
  count(*) FILTER (WHERE finish_reason IN ('max_tokens', 'error')) AS failed,
  CAST(count(*) FILTER (WHERE finish_reason IN ('max_tokens', 'error')) AS DOUBLE) / count(*) AS failure_rate
FROM per_tool GROUP BY tool
