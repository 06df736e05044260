WITH judged AS (
  SELECT *, status_code IS NULL OR status_code IN (408, 429) OR status_code >= 500 AS down
  FROM (SELECT DISTINCT * FROM gateway_requests)
  WHERE status_code IS NULL OR status_code IN (408, 429) OR status_code < 400 OR status_code >= 500),
placed AS (
  SELECT *, last_value(CASE WHEN NOT down THEN attempt_id END IGNORE NULLS) OVER past AS success_before,
    first_value(CASE WHEN NOT down THEN received_at END IGNORE NULLS) OVER future AS success_after
  FROM judged
  WINDOW past AS (PARTITION BY model ORDER BY received_at, attempt_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    future AS (PARTITION BY model ORDER BY received_at, attempt_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT arg_min(attempt_id, (received_at, attempt_id)) AS first_attempt_id, model, min(received_at) AS first_at, max(received_at) AS last_at,
  any_value(success_after) AS recovered_at, count(*) AS failed, count(DISTINCT nullif(session_id, '')) AS sessions
FROM placed WHERE down GROUP BY model, success_before HAVING count(DISTINCT nullif(session_id, '')) > 1
