-- uses: cutoff
SELECT order_id, min(timezone('Europe/Berlin', shipped_at)) AS shipped_at
FROM shipments
WHERE committed_at < (FROM cutoff) AND (cancelled_at < (FROM cutoff)) IS NOT TRUE
GROUP BY ALL
