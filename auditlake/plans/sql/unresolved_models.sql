WITH names AS (SELECT DISTINCT model_name FROM model_catalog),
r AS (
  SELECT l.model, l.start_time,
    CASE WHEN n.model_name IS NOT NULL THEN n.model_name ELSE a.model_name END AS resolved_name
  FROM audit_log l LEFT JOIN names n ON l.model = n.model_name LEFT JOIN model_aliases a ON l.model = a.alias)
SELECT model, count(*) AS calls,
  min(CASE WHEN start_time <> '' THEN start_time END) AS first_seen,
  max(CASE WHEN start_time <> '' THEN start_time END) AS last_seen
FROM r WHERE resolved_name IS NULL OR resolved_name NOT IN (SELECT model_name FROM names)
GROUP BY model
