-- uses: placed_orders, order_totals, status_by_clock, winning_promo
SELECT order_id AS id, customer_id, guest_email, CAST(NULL AS TEXT) AS channel, placed_at, total_eur, status,
       promo_code AS promo_id
FROM placed_orders JOIN order_totals USING (order_id) JOIN status_by_clock USING (order_id)
LEFT JOIN winning_promo USING (order_id)
WHERE clock = 'wall'
