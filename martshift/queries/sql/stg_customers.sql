-- uses: operational_customers, customer_dedupe_map
SELECT id AS customer_id, * EXCLUDE (id, deleted_at)
FROM operational_customers
WHERE id IN (SELECT canonical_id FROM customer_dedupe_map)
UNION ALL BY NAME
SELECT 0 AS customer_id, 'guest' AS email
