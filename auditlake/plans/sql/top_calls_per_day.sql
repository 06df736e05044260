WITH calls AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, start_time ORDER BY end_time DESC) AS rn FROM audit_log
  ) WHERE rn = 1
)
SELECT day, rank, id, start_time, model, total_tokens FROM (
  SELECT substr(start_time, 1, 10) AS day, id, start_time, model, total_tokens,
    CAST(row_number() OVER (PARTITION BY substr(start_time, 1, 10) ORDER BY total_tokens DESC, id ASC, start_time ASC) AS INTEGER) AS rank
  FROM calls WHERE (regexp_matches(start_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(start_time, 1, 4) <> '0000' AND try_strptime(substr(start_time, 1, 10), '%Y-%m-%d') IS NOT NULL))
WHERE rank <= 3
