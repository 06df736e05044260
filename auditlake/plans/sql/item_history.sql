WITH events AS (
  SELECT DISTINCT ON (seq) keys.id.S AS id, keys.startTime.S AS start_time, seq, event_name, approx_arrival, new_image
  FROM change_records WHERE coalesce(keys.id.S, '') <> '' AND keys.startTime.S IS NOT NULL),
placed AS (
  SELECT *, lead(approx_arrival) OVER k AS valid_to, lead(event_name) OVER k AS ended_by,
    count(*) FILTER (event_name IN ('INSERT', 'MODIFY')) OVER k AS version
  FROM events WINDOW k AS (PARTITION BY id, start_time ORDER BY seq))
SELECT id, start_time, version, seq, approx_arrival AS valid_from, valid_to, ended_by, coalesce(new_image.endTime.S, '') AS end_time,
  coalesce(new_image.call_type.S, '') AS call_type, coalesce(new_image.model.S, '') AS model,
  coalesce(try_cast(nullif(regexp_extract(coalesce(new_image.usage.S, ''), '(^|[^\w])total_tokens=(\d+)', 2), '') AS BIGINT), 0) AS total_tokens,
  coalesce(nullif(regexp_extract(coalesce(new_image.response.S, ''), 'finish_reason=''(\w+)''', 1), ''), 'unknown') AS finish_reason
FROM placed WHERE event_name IN ('INSERT', 'MODIFY')
