-- uses: cutoff
SELECT 'customer_versions' AS table_name, count(*) AS row_count, count(DISTINCT r) AS distinct_rows,
    count(DISTINCT r) FILTER (valid_from >= (FROM cutoff)) AS tail_rows FROM customer_versions r
UNION ALL SELECT 'customer_status_events', count(*), count(DISTINCT r),
    count(DISTINCT r) FILTER (committed_at >= (FROM cutoff)) FROM customer_status_events r
UNION ALL SELECT 'platform_orders', count(*), count(DISTINCT r),
    count(DISTINCT r) FILTER (committed_at >= (FROM cutoff)) FROM platform_orders r
UNION ALL SELECT 'order_lines', count(*), count(DISTINCT r),
    count(DISTINCT r) FILTER (committed_at >= (FROM cutoff)) FROM order_lines r
UNION ALL SELECT 'payment_events', count(*), count(DISTINCT r),
    count(DISTINCT r) FILTER (committed_at >= (FROM cutoff)) FROM payment_events r
UNION ALL SELECT 'order_lifecycle_events', count(*), count(DISTINCT r),
    count(DISTINCT r) FILTER (committed_at >= (FROM cutoff)) FROM order_lifecycle_events r
UNION ALL SELECT 'order_promo_applications', count(*), count(DISTINCT r),
    count(DISTINCT r) FILTER (applied_at >= (FROM cutoff)) FROM order_promo_applications r
UNION ALL SELECT 'shipments', count(*), count(DISTINCT r),
    count(DISTINCT r) FILTER (committed_at >= (FROM cutoff)) FROM shipments r
UNION ALL SELECT 'products', count(*), count(DISTINCT r), NULL FROM products r
UNION ALL SELECT 'currencies', count(*), count(DISTINCT r), NULL FROM currencies r
UNION ALL SELECT 'fx_daily', count(*), count(DISTINCT r), NULL FROM fx_daily r
UNION ALL SELECT 'extract_meta', count(*), count(DISTINCT r), NULL FROM extract_meta r
