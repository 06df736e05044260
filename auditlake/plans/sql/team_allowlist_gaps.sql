WITH full_list AS (SELECT model_name AS name FROM model_catalog UNION SELECT alias FROM model_aliases)
SELECT t.team_id, t.team_alias, f.name AS missing_name
FROM teams t, full_list f
WHERE len(t.models) > 0 AND NOT list_contains(t.models, f.name)
