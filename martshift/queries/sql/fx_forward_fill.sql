WITH days AS (
    SELECT currency,
           CAST(unnest(generate_series(min(date), (SELECT max(date) FROM fx_daily), INTERVAL 1 DAY)) AS DATE) AS day
    FROM fx_daily GROUP BY currency
)
SELECT d.currency, day AS date,
       -- Bank holidays of the dual-write period.
       isodow(day) <= 5
           AND day NOT IN ('2025-04-18', '2025-04-21', '2025-05-01', '2025-12-25', '2025-12-26', '2026-01-01')
           AS is_business_day,
       f.date AS fixing_date, rate_to_eur
FROM days d ASOF JOIN fx_daily f ON f.currency = d.currency AND day >= f.date
