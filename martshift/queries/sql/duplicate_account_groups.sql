-- uses: stg_customers, customer_recency_frequency
SELECT trim(lower(email), ' ') AS email_key, count(*) AS account_count, min(customer_id) AS canonical_id,
       arg_min(order_count, customer_id) AS mapped_order_count,
       arg_min(total_spend_eur, customer_id) AS mapped_revenue_eur
FROM stg_customers JOIN customer_recency_frequency USING (customer_id) GROUP BY ALL
