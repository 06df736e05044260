WITH calls AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, start_time ORDER BY end_time DESC) AS rn FROM audit_log
  ) WHERE rn = 1
), per_call AS (
  SELECT DISTINCT id, start_time, unnest(tool_names) AS tool, session_id, device_id FROM calls),
agg AS (SELECT tool, count(*) AS calls,
  count(DISTINCT CASE WHEN (session_id IS NOT NULL AND session_id <> '') THEN session_id END) AS sessions,
  count(DISTINCT CASE WHEN (device_id IS NOT NULL AND device_id <> '') THEN device_id END) AS devices
  FROM per_call GROUP BY tool)
SELECT tool, calls, sessions, devices,
  CAST(row_number() OVER (ORDER BY calls DESC, tool ASC) AS INTEGER) AS rank FROM agg
