-- uses: stg_payments, placed_orders
SELECT payment_id, order_id, day, currency, kind, amount_eur FROM stg_payments JOIN placed_orders USING (order_id)
