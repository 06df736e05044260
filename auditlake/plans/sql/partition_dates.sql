WITH u AS (SELECT DISTINCT ON (seq) * FROM change_records WHERE event_name IN ('INSERT', 'MODIFY') AND new_image IS NOT NULL), d AS (SELECT seq, CASE WHEN regexp_matches(coalesce(new_image.startTime.S, ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND substr(new_image.startTime.S, 1, 4) <> '0000'
  AND try_strptime(substr(new_image.startTime.S, 1, 10), '%Y-%m-%d') IS NOT NULL
  THEN substr(new_image.startTime.S, 1, 10) ELSE '2026-05-01' END AS d FROM u)
SELECT seq, substr(d, 1, 4) AS year, substr(d, 6, 2) AS month, substr(d, 9, 2) AS day FROM d
