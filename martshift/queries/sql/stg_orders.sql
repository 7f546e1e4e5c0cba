-- uses: placed_orders, order_attribution, order_totals, order_status, winning_promo
SELECT order_id, a.customer_id, CAST(NULL AS TEXT) AS channel, placed_at, committed_at AS placed_at_utc, total_eur,
       status, promo_code AS promo_id
FROM placed_orders JOIN order_attribution a USING (order_id) JOIN order_totals USING (order_id)
JOIN order_status USING (order_id) LEFT JOIN winning_promo USING (order_id)
