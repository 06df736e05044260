WITH calls AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, start_time ORDER BY end_time DESC) AS rn FROM audit_log
  ) WHERE rn = 1
),
d AS (
  SELECT id, start_time, end_time, model,
    CAST(trunc(date_diff('microsecond',
      CASE WHEN regexp_matches(start_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_cast(start_time AS TIMESTAMP) END,
      CASE WHEN regexp_matches(end_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_cast(end_time AS TIMESTAMP) END) / 1000.0) AS BIGINT) AS duration_ms
  FROM calls
),
r AS (SELECT model, duration_ms, row_number() OVER (PARTITION BY model ORDER BY duration_ms) AS pos,
        count(*) OVER (PARTITION BY model) AS n FROM d WHERE duration_ms IS NOT NULL),
t AS (SELECT model, min(duration_ms) FILTER (WHERE pos * 100 >= 95 * n) AS threshold_ms FROM r GROUP BY model)
SELECT d.id, d.start_time, d.end_time, d.model, d.duration_ms, t.threshold_ms
FROM d JOIN t ON d.model = t.model WHERE d.duration_ms > t.threshold_ms
