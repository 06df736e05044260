WITH r AS (
  SELECT *, trim(start_date, ' 	
') AS s, trim(end_date, ' 	
') AS e FROM search_requests),
v AS (SELECT *,
  CASE WHEN regexp_matches(coalesce(s, ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND s NOT LIKE '0000%' THEN try_strptime(s, '%Y-%m-%d') END AS sd,
  CASE WHEN regexp_matches(coalesce(e, ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND e NOT LIKE '0000%' THEN try_strptime(e, '%Y-%m-%d') END AS ed FROM r),
st AS (SELECT *, CASE WHEN coalesce(s, '') = '' OR coalesce(e, '') = '' THEN 'missing_date'
  WHEN sd IS NULL OR ed IS NULL THEN 'bad_date' WHEN page_size < 0 THEN 'bad_page_size'
  WHEN sd >= ed THEN 'empty_range' ELSE 'ok' END AS status FROM v)
SELECT request_id, status,
  CASE WHEN status = 'ok' THEN CAST(least(coalesce(page_size, 50), 200) AS INTEGER) END AS effective_page_size,
  CASE WHEN status = 'ok' THEN CAST(
    (coalesce(trim(model, ' 	
'), '') <> '')::INT + (coalesce(trim(call_type, ' 	
'), '') <> '')::INT
    + (coalesce(trim(session_id, ' 	
'), '') <> '')::INT + (coalesce(trim(device_id, ' 	
'), '') <> '')::INT
    + (coalesce(trim(source_ip, ' 	
'), '') <> '')::INT + (coalesce(trim(finish_reason, ' 	
'), '') <> '')::INT
    + (coalesce(trim(keyword, ' 	
'), '') <> '')::INT + coalesce(has_tool_calls, false)::INT
    + (min_total_tokens IS NOT NULL)::INT AS INTEGER) END AS active_filters
FROM st
