-- uses: cutoff, placed_orders
WITH log AS (
    SELECT order_id, committed_at AS happened, kind FROM payment_events
    UNION ALL BY NAME
    SELECT order_id, committed_at AS happened, state, event_id FROM order_lifecycle_events
)
SELECT order_id,
       min(happened) FILTER (kind = 'capture') AS first_capture_at,
       min(happened) FILTER (state = 'fulfilled') AS first_fulfilled_at,
       min(happened) FILTER (state = 'cancelled') AS first_cancelled_at,
       last(state ORDER BY happened, event_id) FILTER (state IS NOT NULL) AS latest_state
FROM placed_orders LEFT JOIN (FROM log WHERE happened < (FROM cutoff)) USING (order_id)
GROUP BY ALL
