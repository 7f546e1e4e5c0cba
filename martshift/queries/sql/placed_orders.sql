-- uses: cutoff
SELECT DISTINCT *, timezone('Europe/Berlin', committed_at) AS placed_at, CAST(placed_at AS DATE) AS day
FROM platform_orders
WHERE committed_at < (FROM cutoff)
