WITH m AS (SELECT model, count(*) AS calls FROM audit_log GROUP BY model),
names AS (SELECT DISTINCT model_name FROM model_catalog),
r AS (
  SELECT m.model, m.calls,
    CASE WHEN n.model_name IS NOT NULL THEN n.model_name ELSE a.model_name END AS resolved_name,
    CASE WHEN n.model_name IS NOT NULL THEN false WHEN a.alias IS NOT NULL THEN true END AS via_alias
  FROM m LEFT JOIN names n ON m.model = n.model_name LEFT JOIN model_aliases a ON m.model = a.alias),
b AS (SELECT DISTINCT model_name, target FROM model_catalog)
SELECT r.model, r.resolved_name, r.via_alias,
  CASE WHEN b.target IS NOT NULL THEN split_part(b.target, '/', 1) END AS provider,
  CASE WHEN b.target IS NOT NULL THEN substr(b.target, strpos(b.target, '/') + 1) END AS model_id,
  r.calls
FROM r LEFT JOIN b ON r.resolved_name = b.model_name
