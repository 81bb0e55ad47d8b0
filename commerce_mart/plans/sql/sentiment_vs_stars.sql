-- uses: fact_reviews
SELECT review_score,
       count(*) FILTER (ai_sentiment = 'positive') AS positive_count,
       count(*) FILTER (ai_sentiment = 'neutral') AS neutral_count,
       count(*) FILTER (ai_sentiment = 'negative') AS negative_count,
       count(*) FILTER (ai_sentiment IS NULL) AS unscored_count,
       CASE WHEN review_score IN (1, 2) THEN negative_count
            WHEN review_score = 3 THEN neutral_count
            WHEN review_score IN (4, 5) THEN positive_count
       END / nullif(count(ai_sentiment), 0) AS agreement
FROM fact_reviews
GROUP BY review_score
