-- uses: review_texts
WITH counted AS (
    SELECT *,
           CASE WHEN is_padding THEN [] ELSE regexp_extract_all(lower(message), '\p{L}+') END
               AS tokens,
           len([t FOR t IN tokens IF t IN ('bom', 'boa', 'ótimo', 'ótima', 'excelente', 'perfeito',
                                           'adorei', 'rápida')]) AS p,
           len([t FOR t IN tokens IF t IN ('ruim', 'péssimo', 'péssima', 'horrível', 'defeito',
                                           'quebrado', 'atraso', 'errado')]) AS n,
           [t FOR t IN ['entrega', 'qualidade', 'preço', 'atendimento', 'embalagem', 'produto',
                        'prazo'] IF list_contains(tokens, t)] AS topics
    FROM review_texts
)
SELECT review_id, order_id, review_score, message AS review_comment_message,
       CASE WHEN p > n THEN 'positive' WHEN p < n THEN 'negative' WHEN p = n THEN 'neutral' END
           AS ai_sentiment,
       CASE WHEN p = n THEN 50 ELSE 30 + (65 * abs(p - n)) // (p + n + 1) END / 100
           AS ai_sentiment_score,
       CASE WHEN message IS NOT NULL THEN coalesce(array_to_string(topics[1:3], ', '), '') END
           AS ai_topics,
       written
FROM counted
