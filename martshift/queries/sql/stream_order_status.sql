-- uses: order_payments, order_status
SELECT * FROM order_payments JOIN order_status USING (order_id)
