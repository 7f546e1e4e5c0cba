-- uses: customer_orders, customer_cohort_assignments
SELECT cohort_month, order_id, customer_id, total_eur
FROM customer_orders JOIN customer_cohort_assignments USING (customer_id)
