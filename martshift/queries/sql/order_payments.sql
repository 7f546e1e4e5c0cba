-- uses: placed_orders, stg_payments
SELECT order_id,
       CAST(coalesce(sum(amount_eur) FILTER (kind = 'capture'), 0) AS DECIMAL(18, 2)) AS captured_eur,
       CAST(coalesce(sum(amount_eur) FILTER (kind = 'refund'), 0) AS DECIMAL(18, 2)) AS refunded_eur
FROM placed_orders LEFT JOIN stg_payments USING (order_id)
GROUP BY ALL
