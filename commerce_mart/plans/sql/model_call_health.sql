-- uses: model_reply_parsing
SELECT called_at::DATE AS call_date, hour(called_at)::INTEGER AS call_hour,
       CASE WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status = 429 THEN 'throttled'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN extracted IS NULL THEN 'no_reply'
            WHEN ai_sentiment IS NULL THEN 'no_verdict'
            ELSE 'scored' END AS outcome,
       count(*) AS calls,
       coalesce(sum((document ->> '$.usage.input_tokens')::BIGINT), 0)::BIGINT AS input_tokens,
       coalesce(sum((document ->> '$.usage.output_tokens')::BIGINT), 0)::BIGINT AS output_tokens
FROM (SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS document
      FROM model_replies)
JOIN model_reply_parsing USING (call_id)
GROUP BY call_date, call_hour, outcome
