-- uses: placed_orders, stg_order_lines
SELECT order_id, CAST(coalesce(sum(net_eur), 0) AS DECIMAL(18, 2)) AS total_eur
FROM placed_orders LEFT JOIN stg_order_lines USING (order_id)
GROUP BY ALL
