-- uses: mart_first_order_analysis
SELECT customer_id, CAST(date_trunc('month', placed_at) AS DATE) AS cohort_month, order_id AS first_order_id,
       placed_at AS first_placed_at
FROM mart_first_order_analysis
