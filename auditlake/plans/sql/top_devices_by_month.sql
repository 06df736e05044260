WITH calls AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, start_time ORDER BY end_time DESC) AS rn FROM audit_log
  ) WHERE rn = 1
), per AS (
  SELECT substr(start_time, 1, 7) AS month, device_id, CAST(sum(total_tokens) AS BIGINT) AS total_tokens, count(*) AS calls
  FROM calls WHERE (regexp_matches(start_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(start_time, 1, 4) <> '0000' AND try_strptime(substr(start_time, 1, 10), '%Y-%m-%d') IS NOT NULL) AND (device_id IS NOT NULL AND device_id <> '') GROUP BY ALL)
SELECT month, rank, device_id, total_tokens, calls FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY total_tokens DESC, device_id ASC) AS INTEGER) AS rank FROM per)
WHERE rank <= 10
