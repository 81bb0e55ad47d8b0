-- uses: review_texts, model_reply_parsing
WITH latest AS (
    SELECT p.*
    FROM model_reply_parsing p JOIN model_replies USING (call_id)
    WHERE extracted IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.review_id ORDER BY called_at DESC, call_id DESC) = 1
), judged AS (
    SELECT review_id, order_id, review_score, message,
           CASE WHEN message IS NULL THEN NULL
                WHEN is_padding THEN {label: 'neutral', score: 0.5::DOUBLE, topics: ''}
                WHEN call_id IS NULL THEN {label: 'error', score: 0.0::DOUBLE, topics: ''}
                ELSE {label: ai_sentiment, score: ai_sentiment_score, topics: ai_topics}
           END AS verdict
    FROM review_texts LEFT JOIN latest USING (review_id)
)
SELECT review_id, order_id, review_score, message AS review_comment_message,
       verdict.label AS ai_sentiment, verdict.score AS ai_sentiment_score,
       verdict.topics AS ai_topics
FROM judged
