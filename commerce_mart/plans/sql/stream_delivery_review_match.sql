-- uses: order_rows
SELECT DISTINCT order_id, order_delivered_customer_date AS delivered_at, review_id, review_score,
       review_answer_timestamp AS answered_at,
       date_diff('microsecond', delivered_at, answered_at) / 3600e6 AS hours_to_review
FROM order_rows JOIN raw_order_reviews USING (order_id)
WHERE exported_at IS NULL AND hours_to_review BETWEEN 0 AND 168
