-- uses: cutoff, stg_payments
WITH moves AS (
    SELECT currency, CAST(committed_at AS DATE) AS moved, sum(IF(kind = 'refund', -1, 1) * amount_minor) AS minor,
           sum(IF(kind = 'refund', -amount_eur, amount_eur)) AS eur
    FROM stg_payments WHERE currency <> 'EUR' GROUP BY ALL
), days AS (
    SELECT currency, CAST(unnest(generate_series(
        min(moved), CAST(timezone('Europe/Berlin', (FROM cutoff) - INTERVAL 1 MICROSECOND) AS DATE), INTERVAL 1 DAY
    )) AS DATE) AS day
    FROM moves GROUP BY currency
), balances AS (
    SELECT currency, day, CAST(sum(minor) AS BIGINT) AS balance_minor,
           CAST(coalesce(sum(eur), 0) AS DECIMAL(18, 2)) AS booked_eur
    FROM days JOIN moves USING (currency) WHERE moved <= day GROUP BY ALL
), fractions AS (
    SELECT b.*, balance_minor * CAST(CAST(rate_to_eur AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) AS n,
           CAST(10 ** (exponent + 6) AS HUGEINT) AS d
    FROM balances b JOIN currencies ON code = b.currency
    ASOF LEFT JOIN fx_daily f ON f.currency = b.currency AND day >= f.date
)
SELECT * EXCLUDE (n, d),
       CAST(sign(n) * ((2 * abs(n) + d - 1 + abs(n) // d % 2) // (2 * d)) * 0.01 AS DECIMAL(18, 2)) AS revalued_eur
FROM fractions
