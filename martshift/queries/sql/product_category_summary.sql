-- uses: stg_order_lines
SELECT category, CAST(sum(quantity) AS BIGINT) AS category_units,
       CAST(sum(net_eur) AS DECIMAL(18, 2)) AS category_revenue_eur
FROM stg_order_lines JOIN products USING (sku) GROUP BY ALL
