SELECT * FROM audit_log WHERE id = 'chatcmpl-00000120-0000-0000-4eb9-07e5dfc58158'
ORDER BY start_time DESC, end_time DESC LIMIT 1
