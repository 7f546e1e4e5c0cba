-- uses: order_line_revenue
SELECT day, sku, category, CAST(sum(quantity) AS BIGINT) AS daily_units,
       CAST(sum(net_eur) AS DECIMAL(18, 2)) AS daily_revenue_eur
FROM order_line_revenue LEFT JOIN products USING (sku) GROUP BY ALL
