-- uses: placed_orders, order_totals, order_status
WITH days AS (
    SELECT day, count(*) AS order_count, count(*) FILTER (status NOT IN ('pending', 'cancelled')) AS settled_count,
           CAST(sum(t.total_eur) AS DECIMAL(18, 2)) AS total_eur,
           CAST(sum(IF(status IN ('pending', 'cancelled'), 0, t.total_eur)) AS DECIMAL(18, 2)) AS settled_eur
    FROM placed_orders JOIN order_totals t USING (order_id) JOIN order_status USING (order_id) GROUP BY ALL
), fractions AS (
    SELECT *, CAST(settled_eur * 100 AS HUGEINT) AS m, nullif(settled_count, 0) AS c,
           m * 10000 * sign(total_eur) AS n, nullif(CAST(abs(total_eur) * 100 AS HUGEINT), 0) AS d
    FROM days
)
SELECT * EXCLUDE (m, c, n, d),
       CAST(sign(n) * ((2 * abs(n) + d - 1 + abs(n) // d % 2) // (2 * d)) * 0.01 AS DECIMAL(18, 2)) AS settled_pct,
       CAST(sign(m) * ((2 * abs(m) + c - 1 + abs(m) // c % 2) // (2 * c)) * 0.01 AS DECIMAL(18, 2)) AS avg_settled_eur
FROM fractions
