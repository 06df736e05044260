WITH e AS (
  SELECT keys.id.S AS id, keys.startTime.S AS start_time, seq, event_name, new_image
  FROM change_records WHERE coalesce(keys.id.S, '') <> '' AND keys.startTime.S IS NOT NULL),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, start_time ORDER BY seq DESC) AS rn FROM e) WHERE rn = 1),
snapshot AS (
  SELECT id, start_time, coalesce(new_image.endTime.S, '') AS end_time, coalesce(new_image.call_type.S, '') AS call_type,
    coalesce(new_image.model.S, '') AS model, try_cast(trim(new_image.ttl.N) AS BIGINT) AS ttl,
    seq AS last_seq, event_name AS last_event
  FROM last WHERE event_name IN ('INSERT', 'MODIFY'))
SELECT * FROM snapshot WHERE ttl IS NULL OR ttl > 1776643200
