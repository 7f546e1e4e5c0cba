-- uses: stg_order_lines
WITH fractions AS (
    SELECT * EXCLUDE (currency, net_eur), CAST(unit_price_minor AS HUGEINT) * quantity AS gross,
           CAST(discount_minor AS HUGEINT) * 10000 * sign(gross) AS n, greatest(abs(gross), 1) AS d
    FROM stg_order_lines
)
SELECT * EXCLUDE (gross, n, d),
       CAST(sign(n) * ((2 * abs(n) + d - 1 + abs(n) // d % 2) // (2 * d)) * 0.0001 AS DECIMAL(18, 4)) AS discount_rate
FROM fractions
