-- uses: review_texts
SELECT review_id, order_id,
       concat_ws(chr(10),
           'Analise este review em português:', '',
           '"' || substr(message, 1, 500) || '"', '',
           'Responda APENAS com JSON (sem markdown):',
           '{"sentiment": "positive|negative|neutral", "score": 0.0, "topics": ["tópico1"]}'
       ) AS prompt,
       to_json({max_tokens: 400, temperature: 0.1::DOUBLE,
                messages: [{role: 'user', content: prompt}]})::VARCHAR AS request_body
FROM review_texts
WHERE NOT is_padding
