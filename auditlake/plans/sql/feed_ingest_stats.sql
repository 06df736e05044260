WITH r AS (SELECT DISTINCT ON (batch_id, seq) * FROM change_records)
SELECT batch_id, count(*) AS records,
  count(*) FILTER (WHERE event_name IN ('INSERT', 'MODIFY') AND new_image IS NOT NULL AND (coalesce(new_image.id.S, '') <> '' AND coalesce(new_image.startTime.S, '') <> '')) AS processed,
  count(*) FILTER (WHERE event_name IN ('INSERT', 'MODIFY') AND NOT (new_image IS NOT NULL AND (coalesce(new_image.id.S, '') <> '' AND coalesce(new_image.startTime.S, '') <> ''))) AS errors,
  count(*) FILTER (WHERE event_name NOT IN ('INSERT', 'MODIFY')) AS skipped
FROM r GROUP BY batch_id
