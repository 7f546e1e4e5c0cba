-- uses: placed_orders, order_attribution, order_totals, stg_customers
SELECT order_id, a.customer_id, placed_at, total_eur, segment, region, c.customer_id IS NOT NULL AS is_listed
FROM placed_orders JOIN order_totals USING (order_id) JOIN order_attribution a USING (order_id)
LEFT JOIN stg_customers c ON c.customer_id = a.customer_id
