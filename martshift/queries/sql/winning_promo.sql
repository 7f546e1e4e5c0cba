-- uses: order_totals, stg_promo_applications
SELECT order_id, first(promo_code ORDER BY seq, applied_at, promo_code) AS promo_code
FROM stg_promo_applications JOIN order_totals USING (order_id)
WHERE removed_at IS NULL AND (total_eur >= 40 OR NOT starts_with(promo_code, 'PROMO-SAVE'))
GROUP BY ALL
