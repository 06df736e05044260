SELECT CAST(row_number() OVER (ORDER BY start_time DESC, id DESC) AS INTEGER) AS rank, id, call_type, model, start_time, end_time, completion_tokens, prompt_tokens, total_tokens, cached_tokens, reasoning_tokens, finish_reason, response_preview, has_tool_calls, tool_names, message_count, user_message_preview, device_id, session_id, source_ip
FROM audit_log WHERE start_time >= '2026-03-01' AND start_time < '2026-04-01' AND (contains(lower(user_message_preview), 'don''t') OR contains(lower(response_preview), 'don''t'))
ORDER BY start_time DESC, id DESC LIMIT 200
