SELECT id, start_time, end_time, CAST(generate_subscripts(tool_names, 1) - 1 AS INTEGER) AS position, unnest(tool_names) AS tool
FROM (SELECT DISTINCT * FROM audit_log) WHERE len(tool_names) > 0
UNION ALL
SELECT id, start_time, end_time, NULL, NULL FROM (SELECT DISTINCT * FROM audit_log) WHERE len(tool_names) = 0
