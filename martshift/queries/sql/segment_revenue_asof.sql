-- uses: placed_orders, order_totals, operational_customers
WITH at_order AS (
    SELECT order_id, o.customer_id, first(segment ORDER BY valid_from DESC, email, segment, region) AS then_segment
    FROM placed_orders o LEFT JOIN customer_versions v ON v.customer_id = o.customer_id AND valid_from <= committed_at
    WHERE o.customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(then_segment, 'UNKNOWN') AS segment_at_order, coalesce(segment, 'UNKNOWN') AS segment_at_cutoff,
       count(*) AS order_count, CAST(sum(total_eur) AS DECIMAL(18, 2)) AS revenue_eur
FROM at_order JOIN order_totals USING (order_id) LEFT JOIN operational_customers ON id = customer_id
GROUP BY ALL
