-- uses: stg_order_lines, placed_orders
SELECT order_line_id, order_id, day, sku, quantity, currency, net_eur
FROM stg_order_lines JOIN placed_orders USING (order_id)
