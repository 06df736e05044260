WITH calls AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, start_time ORDER BY end_time DESC) AS rn FROM audit_log
  ) WHERE rn = 1
)
SELECT model, CAST(sum(prompt_tokens) AS BIGINT) AS prompt_tokens, CAST(sum(cached_tokens) AS BIGINT) AS cached_tokens,
  CASE WHEN sum(prompt_tokens) <> 0 THEN CAST(sum(cached_tokens) AS DOUBLE) / sum(prompt_tokens) END AS cache_ratio
FROM calls GROUP BY model
