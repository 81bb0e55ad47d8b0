-- uses: fact_reviews, product_categories
SELECT product_category_name, topic, count(*) AS mentions,
       count(*) FILTER (ai_sentiment = 'positive') AS positive_count,
       count(*) FILTER (ai_sentiment = 'negative') AS negative_count,
       (positive_count - negative_count) / mentions AS net_sentiment,
       avg(review_score) FILTER (review_score BETWEEN 1 AND 5) AS avg_score
FROM (SELECT *, unnest(string_split(ai_topics, ', ')) AS topic
      FROM fact_reviews WHERE ai_topics <> '')
JOIN (SELECT DISTINCT order_id, product_category_name
      FROM raw_order_items JOIN product_categories USING (product_id)) USING (order_id)
GROUP BY product_category_name, topic
