-- uses: winning_promo, order_totals
SELECT promo_code, count(*) AS order_count, CAST(sum(total_eur) AS DECIMAL(18, 2)) AS promo_revenue_eur
FROM winning_promo JOIN order_totals USING (order_id) GROUP BY ALL
