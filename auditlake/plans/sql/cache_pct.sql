SELECT DISTINCT id, start_time, end_time, cached_tokens, prompt_tokens,
  CASE WHEN prompt_tokens > 0 THEN ((CAST(cached_tokens AS HUGEINT) * 2000 + prompt_tokens) // (2 * prompt_tokens)) / 10.0 ELSE 0.0 END AS cache_pct
FROM (SELECT DISTINCT * FROM audit_log)
