-- uses: customer_orders
WITH activity AS (
    SELECT customer_unique_id, purchase_date,
           date_trunc('month', min(purchase_date) OVER (PARTITION BY customer_unique_id))::DATE
               AS cohort_month
    FROM customer_orders
    WHERE purchase_date IS NOT NULL AND customer_unique_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size
    FROM activity
    GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, purchase_date)::INTEGER AS months_since,
       count(DISTINCT customer_unique_id) AS active_buyers, cohort_size,
       active_buyers / cohort_size AS retention
FROM activity JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
