-- uses: cutoff, placed_orders
WITH starts AS (
    SELECT lower(guest_email) AS address, min(committed_at) AS start
    FROM placed_orders WHERE customer_id IS NULL AND guest_email != '' GROUP BY ALL
), signups AS (
    SELECT lower(email) AS address, min(valid_from) AS signup
    FROM customer_versions WHERE valid_from < (FROM cutoff) GROUP BY ALL
), guests AS (
    SELECT start, signup, CAST(timezone('Europe/Berlin', start) AS DATE) AS start_day,
           CAST(timezone('Europe/Berlin', signup) AS DATE) - start_day AS waited
    FROM starts LEFT JOIN signups USING (address)
), months AS (
    SELECT CAST(date_trunc('month', start_day) AS DATE) AS first_month, count(*) AS guest_count,
           count(*) FILTER (signup <= start) AS known_count, count(*) FILTER (signup > start) AS converted_count,
           100 * sum(waited) FILTER (signup > start) AS m
    FROM guests GROUP BY ALL
), fractions AS (
    SELECT *, 10000 * converted_count AS n, nullif(guest_count - known_count, 0) AS d, nullif(converted_count, 0) AS e
    FROM months
)
SELECT * EXCLUDE (m, n, d, e),
       CAST((2 * n + d - 1 + n // d % 2) // (2 * d) * 0.0001 AS DECIMAL(18, 4)) AS conversion_rate,
       CAST((2 * m + e - 1 + m // e % 2) // (2 * e) * 0.01 AS DECIMAL(18, 2)) AS avg_days_to_signup
FROM fractions
