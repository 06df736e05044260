SELECT id, start_time, end_time, CAST(trunc(date_diff('microsecond', (CASE WHEN regexp_matches(start_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_cast(start_time AS TIMESTAMP) END), (CASE WHEN regexp_matches(end_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN try_cast(end_time AS TIMESTAMP) END)) / 1000.0) AS BIGINT) AS duration_ms FROM (SELECT DISTINCT * FROM audit_log)
