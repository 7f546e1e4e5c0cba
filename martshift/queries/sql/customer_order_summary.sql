-- uses: customer_orders
SELECT customer_id, count(*) AS total_orders, CAST(sum(total_eur) AS DECIMAL(18, 2)) AS total_spend_eur,
       min(placed_at) AS first_placed_at, max(placed_at) AS last_placed_at
FROM customer_orders WHERE customer_id <> 0 GROUP BY ALL
