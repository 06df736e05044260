SELECT year, month, day, error, count(*) AS rejects,
  count(*) FILTER (WHERE json_valid(raw_record) AND coalesce(json_extract_string(raw_record, '$.id.S'), '') <> '') AS with_id,
  count(DISTINCT CASE WHEN json_valid(raw_record) THEN json_extract_string(raw_record, '$.model.S') END) AS models
FROM reject_log GROUP BY ALL
