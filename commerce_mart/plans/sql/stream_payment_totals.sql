-- uses: order_payment_totals
SELECT * FROM order_payment_totals
