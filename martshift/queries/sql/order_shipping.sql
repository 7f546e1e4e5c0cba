-- uses: customer_orders, stg_shipments
-- Minutes times 5/3 are hundredths of an hour, and are never a tie.
SELECT order_id, customer_id, coalesce(segment, 'UNKNOWN') AS segment, placed_at, shipped_at,
       shipped_at IS NOT NULL AS is_shipped,
       CAST(CAST(date_sub('minute', date_trunc('minute', placed_at), date_trunc('minute', shipped_at))
                 * 5 / 3 AS BIGINT) * 0.01 AS DECIMAL(18, 2)) AS lead_time_hours
FROM customer_orders LEFT JOIN stg_shipments USING (order_id)
