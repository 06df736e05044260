WITH texts AS (
  SELECT id, start_time, end_time FROM audit_log
  UNION ALL
  SELECT new_image.id.S, new_image.startTime.S, new_image.endTime.S FROM change_records
  WHERE event_name IN ('INSERT', 'MODIFY') AND new_image.id.S <> '' AND new_image.startTime.S <> ''),
spans AS (
  SELECT id, CASE WHEN regexp_matches(start_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_cast(start_time AS TIMESTAMP) END AS s,
    max(CASE WHEN regexp_matches(end_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_cast(end_time AS TIMESTAMP) END) AS e
  FROM texts GROUP BY id, start_time),
calls AS (SELECT s, e, date_trunc('hour', s) AS hour FROM spans WHERE s < e),
instants AS (SELECT DISTINCT hour, s AS instant FROM calls UNION SELECT DISTINCT hour, hour FROM calls),
running AS (SELECT i.hour, i.instant, count(c.s) AS running FROM instants i LEFT JOIN calls c ON c.s <= i.instant AND c.e > i.instant GROUP BY ALL),
peaks AS (SELECT hour, max(running) AS peak, arg_min(instant, (-running, instant)) AS peak_at FROM running GROUP BY hour)
SELECT hour, started, peak, peak_at FROM peaks JOIN (SELECT hour, count(*) AS started FROM calls GROUP BY hour) USING (hour)
