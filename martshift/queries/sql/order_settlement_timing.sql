-- uses: payment_flows, placed_orders
SELECT order_id, placed_at, min(p.day) AS first_capture_day, max(amount_eur) AS max_capture_amount
FROM payment_flows p JOIN placed_orders USING (order_id) WHERE kind = 'capture' GROUP BY ALL
