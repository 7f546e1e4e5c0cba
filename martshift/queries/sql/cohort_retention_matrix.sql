-- uses: customer_orders, customer_cohort_assignments, mart_customer_cohorts
WITH cells AS (
    SELECT cohort_month, CAST(date_diff('month', cohort_month, placed_at) AS INTEGER) AS months_since,
           count(DISTINCT customer_id) AS active_customers, count(*) AS order_count,
           CAST(sum(total_eur) AS DECIMAL(18, 2)) AS spend_eur
    FROM customer_orders JOIN customer_cohort_assignments USING (customer_id) GROUP BY ALL
), fractions AS (
    SELECT cells.*, active_customers * 10000 AS n, customer_count AS d
    FROM cells JOIN mart_customer_cohorts USING (cohort_month)
)
SELECT * EXCLUDE (n, d), CAST((2 * n + d - 1 + n // d % 2) // (2 * d) * 0.01 AS DECIMAL(18, 2)) AS retention_pct
FROM fractions
