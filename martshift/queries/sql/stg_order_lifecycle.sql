-- uses: cutoff
SELECT DISTINCT * EXCLUDE (committed_at), timezone('Europe/Berlin', committed_at) AS changed_at
FROM order_lifecycle_events
WHERE committed_at < (FROM cutoff)
