WITH events AS (
  SELECT keys.id.S AS id, keys.startTime.S AS start_time, seq, event_name, approx_arrival, try_cast(trim(new_image.ttl.N) AS BIGINT) AS ttl
  FROM change_records WHERE coalesce(keys.id.S, '') <> '' AND keys.startTime.S IS NOT NULL),
items AS (SELECT DISTINCT ON (id, start_time) id, start_time, ttl FROM events WHERE event_name IN ('INSERT', 'MODIFY') ORDER BY id, start_time, seq DESC),
last AS (SELECT DISTINCT ON (id, start_time) id, start_time, event_name, approx_arrival FROM events ORDER BY id, start_time, seq DESC),
final AS (SELECT epoch(max(approx_arrival)) AS clock FROM change_records)
SELECT id, start_time, ttl, coalesce(clock >= ttl, false) AS expired, CASE WHEN event_name = 'REMOVE' THEN approx_arrival END AS removed_at
FROM last LEFT JOIN items USING (id, start_time), final
WHERE event_name = 'REMOVE' OR clock >= ttl
