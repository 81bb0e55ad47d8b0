-- uses: orders_clean
WITH sold AS (
    SELECT * FROM raw_order_items JOIN orders_clean USING (order_id) WHERE seller_id IS NOT NULL
), ratings AS (
    SELECT seller_id, count(*) AS rating_count, avg(review_score) AS avg_rating
    FROM (SELECT DISTINCT seller_id, review_id, order_id, review_score
          FROM sold JOIN raw_order_reviews USING (order_id)
          WHERE review_score BETWEEN 1 AND 5)
    GROUP BY seller_id
), volumes AS (
    SELECT seller_id, count(*) AS units, coalesce(sum(price), 0)::DOUBLE AS revenue,
           count(DISTINCT order_id) AS order_count,
           count(DISTINCT order_id) FILTER (order_delivered_customer_date IS NOT NULL)
               AS delivered_orders,
           count(DISTINCT order_id) FILTER (is_delayed) AS delayed_orders,
           delayed_orders / nullif(delivered_orders, 0) AS delay_rate
    FROM sold
    GROUP BY seller_id
)
SELECT volumes.*, coalesce(rating_count, 0) AS rating_count, avg_rating
FROM volumes LEFT JOIN ratings USING (seller_id)
