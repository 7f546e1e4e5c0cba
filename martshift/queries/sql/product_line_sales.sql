-- uses: stg_order_lines
SELECT order_line_id, order_id, sku, name AS product_name, category, quantity, net_eur
FROM stg_order_lines LEFT JOIN products USING (sku)
