-- uses: fact_reviews
(SELECT * FROM fact_reviews
 WHERE review_comment_message IS NOT NULL
 ORDER BY review_id NULLS LAST, order_id NULLS LAST, review_score NULLS LAST, review_comment_message
 LIMIT 200)
UNION ALL
SELECT * FROM fact_reviews WHERE review_comment_message IS NULL
