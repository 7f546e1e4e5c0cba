-- uses: cutoff, operational_customers
WITH RECURSIVE used AS (
    SELECT DISTINCT customer_id, nullif(trim(lower(email), ' '), '') AS address
    FROM customer_versions WHERE valid_from < (FROM cutoff)
), reach (customer_id, other) AS (
    SELECT id, id FROM operational_customers
    UNION
    SELECT r.customer_id, b.customer_id FROM reach r JOIN used a ON a.customer_id = other JOIN used b USING (address)
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size,
       min(other) FILTER (deleted_at IS NULL) AS surviving_id
FROM reach JOIN operational_customers ON id = other
GROUP BY ALL
