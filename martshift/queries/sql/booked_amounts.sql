-- uses: cutoff
-- Lines and payments in EUR. Integers throughout, because DuckDB divides decimals in floating point.
WITH amounts AS (
    SELECT 'line' AS source, order_line_id AS id, currency, o.committed_at AS priced_at,
           CAST(unit_price_minor AS HUGEINT) * quantity - discount_minor AS minor
    FROM order_lines l JOIN platform_orders o USING (order_id)
    WHERE l.committed_at < (FROM cutoff)
    UNION
    SELECT 'payment', payment_id, currency, committed_at, amount_minor
    FROM payment_events
    WHERE committed_at < (FROM cutoff)
), fixings AS (
    SELECT DISTINCT currency, timezone('Europe/Berlin', date + TIME '16:00') AS in_force_from, rate_to_eur FROM fx_daily
), fractions AS (
    SELECT source, id,
           minor * CAST(CAST(IF(a.currency = 'EUR', 1, rate_to_eur) AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) AS n,
           CAST(10 ** (exponent + 6) AS HUGEINT) AS d
    FROM amounts a
    JOIN currencies ON code = a.currency
    ASOF LEFT JOIN fixings f ON f.currency = a.currency AND priced_at >= in_force_from
)
SELECT source, id,
       CAST(sign(n) * ((2 * abs(n) + d - 1 + abs(n) // d % 2) // (2 * d)) * 0.01 AS DECIMAL(18, 2)) AS eur
FROM fractions
