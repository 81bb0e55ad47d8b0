WITH replies AS (
    SELECT call_id, review_id,
           CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS document,
           CASE WHEN json_type(document, '$.content[0].text') = 'VARCHAR'
                THEN json_extract_string(document, '$.content[0].text') END AS reply,
           coalesce(nullif(regexp_extract(reply, '\{[^{}]*\}'), ''), reply) AS extracted,
           CASE WHEN json_valid(extracted) THEN extracted END AS answer
    FROM model_replies
)
SELECT call_id, review_id, extracted,
       if(reply IS NULL, 'error', json_extract_string(answer, '$.sentiment')) AS ai_sentiment,
       CASE WHEN reply IS NULL THEN 0
            WHEN json_type(answer, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(answer, '$.score') AS DOUBLE)
       END AS ai_sentiment_score,
       CASE WHEN reply IS NULL THEN ''
            WHEN json_type(answer, '$.topics') = 'ARRAY'
            THEN coalesce(array_to_string(json_extract_string(answer, '$.topics[*]'), ', '), '')
       END AS ai_topics
FROM replies
