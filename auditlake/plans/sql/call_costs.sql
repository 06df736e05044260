WITH calls AS (
  SELECT id, start_time FROM audit_log
  UNION
  SELECT new_image.id.S, new_image.startTime.S FROM change_records
  WHERE event_name IN ('INSERT', 'MODIFY') AND new_image.id.S <> '' AND new_image.startTime.S <> ''),
charged AS (
  SELECT call_id AS id, start_time, count(*) AS charges, CAST(sum(amount_micros) AS BIGINT) AS cost_micros
  FROM (SELECT DISTINCT * FROM call_charges) GROUP BY ALL),
carried AS (
  SELECT DISTINCT ON (id, start_time) new_image.id.S AS id, new_image.startTime.S AS start_time,
    CAST(round(try_cast(new_image.spend.N AS DECIMAL(38, 12)), 6) * 1000000 AS BIGINT) AS carried_micros
  FROM change_records WHERE event_name IN ('INSERT', 'MODIFY') ORDER BY id, start_time, seq DESC)
SELECT id, start_time, calls.id IS NOT NULL AS in_log, coalesce(charges, 0) AS charges, cost_micros, carried_micros
FROM calls FULL JOIN charged USING (id, start_time) LEFT JOIN carried USING (id, start_time)
