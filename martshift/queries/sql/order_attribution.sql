-- uses: placed_orders, customer_dedupe_map
SELECT order_id, coalesce(
    (SELECT canonical_id FROM customer_dedupe_map WHERE member_id = o.customer_id),
    o.customer_id,
    (SELECT min(canonical_id) FROM customer_dedupe_map WHERE email_key = lower(o.guest_email)),
    0
) AS customer_id
FROM placed_orders o
