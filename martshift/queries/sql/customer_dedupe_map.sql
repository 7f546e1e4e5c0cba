-- uses: operational_customers
SELECT id AS member_id, lower(email) AS email_key,
       min(id) FILTER (deleted_at IS NULL) OVER (PARTITION BY lower(email)) AS canonical_id
FROM operational_customers
QUALIFY canonical_id IS NOT NULL
