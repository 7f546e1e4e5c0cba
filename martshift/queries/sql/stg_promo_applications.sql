-- uses: cutoff
SELECT * REPLACE (
    timezone('Europe/Berlin', applied_at) AS applied_at,
    timezone('Europe/Berlin', IF(removed_at < (FROM cutoff), removed_at, NULL)) AS removed_at
)
FROM (SELECT DISTINCT * FROM order_promo_applications WHERE applied_at < (FROM cutoff))
