SELECT seller_id, row_number() OVER ranking AS place, amount::DOUBLE AS revenue,
       revenue / nullif(sum(amount) OVER (), 0)::DOUBLE AS revenue_share,
       (sum(amount) OVER ranking)::DOUBLE / nullif(sum(amount) OVER (), 0)::DOUBLE
           AS cumulative_share
FROM (SELECT seller_id, coalesce(sum(price), 0) AS amount
      FROM raw_order_items WHERE seller_id IS NOT NULL GROUP BY seller_id)
WINDOW ranking AS (ORDER BY amount DESC, seller_id)
