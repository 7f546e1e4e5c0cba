-- uses: stg_payments
SELECT CAST(committed_at AS DATE) AS commit_day, currency, kind, count(*) AS payment_count,
       count(*) - count(p.amount_eur) AS unvalued_count, CAST(sum(p.amount_eur) AS DECIMAL(18, 2)) AS amount_eur
FROM stg_payments p GROUP BY ALL
