-- uses: customer_orders
WITH buyers AS (
    SELECT customer_unique_id, (DATE '2025-01-01' - max(purchase_date))::INTEGER AS recency_days,
           count(*) AS frequency, sum(order_revenue) AS spent, count(*) OVER () AS n
    FROM customer_orders
    WHERE purchase_date IS NOT NULL AND customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT customer_unique_id, recency_days, frequency, spent::DOUBLE AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // n)::INTEGER AS monetary_score
FROM buyers
