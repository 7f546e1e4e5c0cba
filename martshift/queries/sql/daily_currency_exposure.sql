-- uses: payment_flows
SELECT DISTINCT day, currency, kind,
       CAST(sum(amount_eur) OVER (PARTITION BY day, currency, kind) AS DECIMAL(18, 2)) AS exposure_eur,
       CAST(sum(amount_eur) OVER (PARTITION BY day, currency) AS DECIMAL(18, 2)) AS total_exposure_eur
FROM payment_flows
