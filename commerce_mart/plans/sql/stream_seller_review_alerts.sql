SELECT seller_id, date_trunc('week', review_answer_timestamp)::DATE AS week_start,
       count(DISTINCT order_id) AS complaint_orders,
       min(review_answer_timestamp) AS first_answer, max(review_answer_timestamp) AS last_answer
FROM raw_order_reviews JOIN raw_order_items USING (order_id)
WHERE review_score IN (1, 2) AND review_answer_timestamp IS NOT NULL AND seller_id IS NOT NULL
GROUP BY seller_id, week_start
HAVING complaint_orders >= 2
