WITH calls AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, start_time ORDER BY end_time DESC) AS rn FROM audit_log
  ) WHERE rn = 1
), agg AS (
  SELECT session_id, device_id, count(*) AS calls,
    min(CASE WHEN (start_time IS NOT NULL AND start_time <> '') THEN start_time END) AS first_start,
    max(CASE WHEN (start_time IS NOT NULL AND start_time <> '') THEN start_time END) AS last_start,
    CAST(sum(total_tokens) AS BIGINT) AS total_tokens,
    count(*) FILTER (WHERE has_tool_calls) AS tool_calls, CAST(max(message_count) AS INTEGER) AS max_messages
  FROM calls WHERE (session_id IS NOT NULL AND session_id <> '') GROUP BY session_id, device_id)
SELECT session_id, device_id, calls, first_start, last_start,
  CAST(trunc(date_diff('microsecond', (CASE WHEN regexp_matches(first_start, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_cast(first_start AS TIMESTAMP) END), (CASE WHEN regexp_matches(last_start, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_cast(last_start AS TIMESTAMP) END)) / 1000000.0) AS BIGINT) AS span_seconds,
  total_tokens, tool_calls, max_messages FROM agg
