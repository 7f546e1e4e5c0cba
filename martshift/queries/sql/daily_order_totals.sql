-- uses: placed_orders, order_totals
SELECT day, count(*) AS order_count, CAST(sum(total_eur) AS DECIMAL(18, 2)) AS total_eur
FROM placed_orders JOIN order_totals USING (order_id) GROUP BY ALL
