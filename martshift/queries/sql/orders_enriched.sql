-- uses: stg_orders, stg_customers
SELECT order_id, customer_id, segment, region, coalesce(segment, 'UNKNOWN') AS segment_label,
       coalesce(region, 'UNKNOWN') AS region_label, placed_at, total_eur, status, promo_id
FROM stg_orders LEFT JOIN stg_customers USING (customer_id)
