WITH calls AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, start_time ORDER BY end_time DESC) AS rn FROM audit_log
  ) WHERE rn = 1
), fam AS (SELECT CASE WHEN contains(lower(model), 'opus') THEN 'opus' WHEN contains(lower(model), 'sonnet') THEN 'sonnet'
  WHEN contains(lower(model), 'haiku') THEN 'haiku' WHEN contains(lower(model), 'gpt') THEN 'gpt'
  WHEN contains(lower(model), 'gemini') THEN 'gemini' ELSE 'other' END AS model_family, finish_reason FROM calls)
SELECT model_family, finish_reason, calls, CAST(calls AS DOUBLE) / sum(calls) OVER (PARTITION BY model_family) AS share
FROM (SELECT model_family, finish_reason, count(*) AS calls FROM fam GROUP BY ALL)
