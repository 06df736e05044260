WITH calls AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, start_time ORDER BY end_time DESC) AS rn FROM audit_log
  ) WHERE rn = 1
)
SELECT substr(start_time, 1, 10) AS day, CASE WHEN contains(lower(model), 'opus') THEN 'opus' WHEN contains(lower(model), 'sonnet') THEN 'sonnet'
  WHEN contains(lower(model), 'haiku') THEN 'haiku' WHEN contains(lower(model), 'gpt') THEN 'gpt'
  WHEN contains(lower(model), 'gemini') THEN 'gemini' ELSE 'other' END AS model_family, count(*) AS calls,
  CAST(sum(total_tokens) AS BIGINT) AS total_tokens,
  count(*) FILTER (WHERE finish_reason IN ('max_tokens', 'error')) AS failed,
  count(*) FILTER (WHERE has_tool_calls) AS with_tools
FROM calls WHERE (regexp_matches(start_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(start_time, 1, 4) <> '0000' AND try_strptime(substr(start_time, 1, 10), '%Y-%m-%d') IS NOT NULL) GROUP BY ALL
