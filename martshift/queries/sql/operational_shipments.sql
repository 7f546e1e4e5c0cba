-- uses: cutoff
SELECT DISTINCT shipment_id AS id, order_id, timezone('Europe/Berlin', shipped_at) AS shipped_at,
       timezone('Europe/Berlin', IF(cancelled_at < (FROM cutoff), cancelled_at, NULL)) AS cancelled_at
FROM shipments
WHERE committed_at < (FROM cutoff)
