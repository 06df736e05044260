SELECT seq, event_name,
  coalesce(new_image.id.S, '') AS id, coalesce(new_image.startTime.S, '') AS start_time,
  coalesce(new_image.endTime.S, '') AS end_time, coalesce(new_image.call_type.S, '') AS call_type,
  coalesce(new_image.model.S, '') AS model, coalesce(new_image.messages.S, '') AS messages,
  coalesce(new_image.response.S, '') AS response, coalesce(new_image.usage.S, '') AS usage,
  coalesce(new_image.metadata.S, '') AS metadata, coalesce(new_image.modelParameters.S, '') AS model_parameters,
  try_cast(trim(new_image.ttl.N) AS BIGINT) AS ttl
FROM change_records
