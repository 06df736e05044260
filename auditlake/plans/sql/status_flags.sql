SELECT finish_reason, finish_reason IN ('max_tokens', 'error') AS is_failed,
  finish_reason = 'stop' AS is_clean_stop, count(*) AS calls FROM audit_log GROUP BY finish_reason
