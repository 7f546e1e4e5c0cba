-- uses: cutoff
WITH profiles AS (
    SELECT DISTINCT ON (customer_id, valid_from) * FROM customer_versions ORDER BY email, segment, region
), standings AS (
    SELECT customer_id, committed_at, bool_or(event_type = 'deleted') AS deleted
    FROM customer_status_events GROUP BY ALL
), moments AS (
    SELECT customer_id, valid_from AS moment FROM profiles UNION SELECT customer_id, committed_at FROM standings
), states AS (
    SELECT m.customer_id, moment, struct_pack(email, segment, region, is_deleted := deleted IS TRUE) AS state
    FROM moments m
    ASOF JOIN profiles p ON p.customer_id = m.customer_id AND moment >= valid_from
    ASOF LEFT JOIN standings s ON s.customer_id = m.customer_id AND moment >= committed_at
    WHERE moment < (FROM cutoff)
), changes AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY moment)
)
SELECT customer_id, moment AS valid_from, lead(moment) OVER (PARTITION BY customer_id ORDER BY moment) AS valid_to,
       state.*
FROM changes
