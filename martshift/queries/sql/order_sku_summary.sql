-- uses: order_line_revenue
SELECT order_id, sku, CAST(sum(quantity) AS BIGINT) AS sku_quantity, CAST(sum(net_eur) AS DECIMAL(18, 2)) AS sku_net_eur
FROM order_line_revenue GROUP BY ALL
