-- uses: fact_reviews, orders_clean
SELECT CASE WHEN delivery_delay_days IS NOT NULL
            THEN greatest(-15, least(15, delivery_delay_days)) END AS delay_days,
       count(*) AS review_count, avg(review_score) AS avg_score,
       avg((review_score <= 2)::INTEGER) AS low_score_share,
       count(ai_sentiment) AS scored_reviews,
       avg((ai_sentiment = 'negative')::INTEGER) AS negative_share
FROM fact_reviews JOIN orders_clean USING (order_id)
WHERE review_score BETWEEN 1 AND 5
GROUP BY ALL
