-- uses: order_payments, order_milestones, order_lifecycle_latest, deletion_cascade
-- Each order twice: with its latest fulfilment event found by instant, and by wall clock.
SELECT order_id, clock, CASE
    WHEN captured_eur BETWEEN 0.01 AND refunded_eur THEN 'refunded'
    WHEN refunded_eur > 0 THEN 'partially_refunded'
    WHEN coalesce(first_cancelled_at, deleted_at) IS NOT NULL THEN 'cancelled'
    WHEN IF(clock = 'instant', latest_state, state) = 'fulfilled' THEN 'shipped'
    ELSE IF(captured_eur > 0, 'paid', 'pending')
END AS status
FROM (SELECT *, unnest(['instant', 'wall']) AS clock FROM order_payments)
JOIN order_milestones USING (order_id)
LEFT JOIN order_lifecycle_latest USING (order_id)
LEFT JOIN deletion_cascade USING (order_id)
