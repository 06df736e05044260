WITH page AS (SELECT CAST(row_number() OVER (ORDER BY start_time DESC, id DESC) AS INTEGER) AS rank, id, call_type, model, start_time, end_time, completion_tokens, prompt_tokens, total_tokens, cached_tokens, reasoning_tokens, finish_reason, response_preview, has_tool_calls, tool_names, message_count, user_message_preview, device_id, session_id, source_ip
FROM audit_log WHERE start_time >= '2026-02-02' AND start_time < '2026-02-16' AND has_tool_calls AND total_tokens >= 1000
ORDER BY start_time DESC, id DESC LIMIT 50)
SELECT rank, id, start_time, raw_messages, raw_response, raw_metadata, raw_model_parameters FROM (
  SELECT p.rank, l.*, row_number() OVER (PARTITION BY p.rank ORDER BY l.end_time DESC) AS rn
  FROM page p JOIN audit_log l ON p.id = l.id AND p.start_time = l.start_time)
WHERE rn = 1
