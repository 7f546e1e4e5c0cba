-- uses: stg_order_lines, stg_payments
WITH known_orders AS (SELECT order_id FROM platform_orders),
     known_accounts AS (SELECT customer_id FROM customer_versions),
     known_currencies AS (SELECT code FROM currencies)
SELECT 'bad_value' AS rule, 'customer_status_events' AS table_name, count(DISTINCT r) AS bad_rows
    FROM customer_status_events r WHERE event_type NOT IN ('deleted', 'restored')
UNION ALL SELECT 'bad_value', 'payment_events', count(DISTINCT r)
    FROM payment_events r WHERE kind NOT IN ('capture', 'refund')
UNION ALL SELECT 'bad_value', 'order_lifecycle_events', count(DISTINCT r)
    FROM order_lifecycle_events r WHERE state NOT IN ('open', 'fulfilled', 'cancelled')
UNION ALL SELECT 'unknown_order', 'order_lines', count(DISTINCT r)
    FROM order_lines r WHERE order_id NOT IN (FROM known_orders)
UNION ALL SELECT 'unknown_order', 'payment_events', count(DISTINCT r)
    FROM payment_events r WHERE order_id NOT IN (FROM known_orders)
UNION ALL SELECT 'unknown_order', 'order_lifecycle_events', count(DISTINCT r)
    FROM order_lifecycle_events r WHERE order_id NOT IN (FROM known_orders)
UNION ALL SELECT 'unknown_order', 'order_promo_applications', count(DISTINCT r)
    FROM order_promo_applications r WHERE order_id NOT IN (FROM known_orders)
UNION ALL SELECT 'unknown_order', 'shipments', count(DISTINCT r)
    FROM shipments r WHERE order_id NOT IN (FROM known_orders)
UNION ALL SELECT 'unknown_account', 'platform_orders', count(DISTINCT r)
    FROM platform_orders r WHERE customer_id IS NOT NULL AND customer_id NOT IN (FROM known_accounts)
UNION ALL SELECT 'unknown_account', 'customer_status_events', count(DISTINCT r)
    FROM customer_status_events r WHERE customer_id NOT IN (FROM known_accounts)
UNION ALL SELECT 'unknown_sku', 'order_lines', count(DISTINCT r)
    FROM order_lines r WHERE sku NOT IN (SELECT sku FROM products)
UNION ALL SELECT 'unknown_currency', 'order_lines', count(DISTINCT r)
    FROM order_lines r WHERE currency NOT IN (FROM known_currencies)
UNION ALL SELECT 'unknown_currency', 'payment_events', count(DISTINCT r)
    FROM payment_events r WHERE currency NOT IN (FROM known_currencies)
UNION ALL SELECT 'unknown_currency', 'fx_daily', count(DISTINCT r)
    FROM fx_daily r WHERE currency NOT IN (FROM known_currencies)
UNION ALL SELECT 'no_rate', 'order_lines', count(*) FROM stg_order_lines WHERE net_eur IS NULL
UNION ALL SELECT 'no_rate', 'payment_events', count(*) FROM stg_payments WHERE amount_eur IS NULL
UNION ALL SELECT 'overlapping_version', 'customer_versions', count(DISTINCT r)
    FROM customer_versions r JOIN customer_versions later ON later.customer_id = r.customer_id
    WHERE later.valid_from > r.valid_from AND (r.valid_to IS NULL OR r.valid_to > later.valid_from)
