-- uses: order_line_revenue
SELECT day, CAST(sum(net_eur) AS DECIMAL(18, 2)) AS net_revenue_eur, count(DISTINCT order_id) AS order_count
FROM order_line_revenue GROUP BY ALL
