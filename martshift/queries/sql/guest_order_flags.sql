-- uses: customer_orders
SELECT order_id, customer_id, customer_id = 0 AS is_unmatched_guest,
       customer_id > 0 AND NOT is_listed AS is_guest_attributed, total_eur
FROM customer_orders
