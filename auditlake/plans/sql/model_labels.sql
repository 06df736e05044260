SELECT model, CASE WHEN contains(lower(model), 'opus') THEN 'opus' WHEN contains(lower(model), 'sonnet') THEN 'sonnet'
  WHEN contains(lower(model), 'haiku') THEN 'haiku' WHEN contains(lower(model), 'gpt') THEN 'gpt'
  WHEN contains(lower(model), 'gemini') THEN 'gemini' ELSE 'other' END AS model_family,
  CASE WHEN split_part(string_split(model, '.')[-1], '-v', 1) = '' THEN model
       ELSE split_part(string_split(model, '.')[-1], '-v', 1) END AS model_label,
  count(*) AS calls
FROM audit_log GROUP BY model
