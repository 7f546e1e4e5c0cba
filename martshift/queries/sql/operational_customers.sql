-- uses: cutoff
WITH profile AS (
    SELECT DISTINCT ON (customer_id) * FROM customer_versions WHERE valid_from < (FROM cutoff)
    ORDER BY valid_from DESC, email, segment, region
), standing AS (
    SELECT DISTINCT ON (customer_id) * FROM customer_status_events WHERE committed_at < (FROM cutoff)
    ORDER BY committed_at DESC, event_type = 'deleted' DESC
)
SELECT customer_id AS id, email, segment, region,
       IF(event_type = 'deleted', timezone('Europe/Berlin', committed_at), NULL) AS deleted_at,
       CAST(NULL AS TEXT) AS last_login_ip
FROM profile LEFT JOIN standing USING (customer_id)
