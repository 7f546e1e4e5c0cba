-- uses: cutoff, placed_orders, stg_payments, deletion_cascade
WITH log AS (
    SELECT DISTINCT p.payment_id, p.order_id, p.committed_at AS happened, p.kind, amount_eur
    FROM payment_events p JOIN stg_payments USING (payment_id)
    UNION ALL BY NAME
    SELECT order_id, committed_at AS happened, event_id, state, state = 'cancelled' AS cancels
    FROM order_lifecycle_events WHERE committed_at < (FROM cutoff)
    UNION ALL BY NAME
    SELECT order_id, deleted_at AS happened, true AS cancels FROM deletion_cascade
    UNION ALL BY NAME
    SELECT order_id, committed_at AS happened FROM placed_orders
), moments AS (
    SELECT DISTINCT order_id, greatest(happened, committed_at) AS changed_at
    FROM log JOIN placed_orders USING (order_id)
), known AS (
    SELECT order_id, changed_at, sum(amount_eur) FILTER (kind = 'capture') AS taken,
           sum(amount_eur) FILTER (kind = 'refund') AS returned, bool_or(cancels) AS is_cancelled,
           last(state ORDER BY happened, event_id) FILTER (state IS NOT NULL) AS last_state
    FROM moments JOIN log USING (order_id)
    WHERE happened <= changed_at
    GROUP BY ALL
), evaluated AS (
    SELECT order_id, changed_at, CASE
        WHEN taken BETWEEN 0.01 AND returned THEN 'refunded'
        WHEN returned > 0 THEN 'partially_refunded'
        WHEN is_cancelled THEN 'cancelled'
        WHEN last_state = 'fulfilled' THEN 'shipped'
        ELSE IF(taken > 0, 'paid', 'pending')
    END AS to_status
    FROM known
)
SELECT order_id, changed_at, lag(to_status) OVER (PARTITION BY order_id ORDER BY changed_at) AS from_status, to_status
FROM evaluated
QUALIFY from_status IS DISTINCT FROM to_status
