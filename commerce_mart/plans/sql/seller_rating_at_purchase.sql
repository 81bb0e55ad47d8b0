-- uses: orders_clean
WITH sales AS (
    SELECT DISTINCT order_id, seller_id FROM raw_order_items WHERE seller_id IS NOT NULL
), ratings AS (
    SELECT DISTINCT seller_id, review_id, order_id, review_score, review_answer_timestamp
    FROM raw_order_reviews JOIN sales USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
)
SELECT s.order_id, s.seller_id, order_purchase_timestamp,
       count(review_score) AS prior_ratings, avg(review_score) AS prior_avg_rating
FROM sales s
JOIN orders_clean o ON o.order_id = s.order_id
LEFT JOIN ratings r
       ON r.seller_id = s.seller_id AND review_answer_timestamp < order_purchase_timestamp
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
