WITH calls AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, start_time ORDER BY end_time DESC) AS rn FROM audit_log
  ) WHERE rn = 1
)
SELECT CAST(substr(start_time, 12, 2) AS INTEGER) AS hour, call_type, count(*) AS calls
FROM calls WHERE (regexp_matches(start_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(start_time, 1, 4) <> '0000' AND try_strptime(substr(start_time, 1, 10), '%Y-%m-%d') IS NOT NULL) AND regexp_matches(start_time, '^.{10} [0-9]{2}')
  AND CAST(substr(start_time, 12, 2) AS INTEGER) BETWEEN 0 AND 23
GROUP BY ALL
