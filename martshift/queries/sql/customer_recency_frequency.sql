-- uses: stg_customers, customer_order_summary
SELECT customer_id, segment, region, coalesce(total_orders, 0) AS order_count,
       coalesce(total_spend_eur, 0) AS total_spend_eur, first_placed_at, last_placed_at
FROM stg_customers LEFT JOIN customer_order_summary USING (customer_id) WHERE customer_id <> 0
