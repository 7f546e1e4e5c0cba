-- uses: order_totals, order_payments
SELECT * FROM order_totals JOIN order_payments USING (order_id)
