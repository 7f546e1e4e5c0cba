-- uses: cutoff, placed_orders, order_milestones
SELECT order_id, customer_id, min(e.committed_at) AS deleted_at
FROM placed_orders o JOIN order_milestones USING (order_id) JOIN customer_status_events e USING (customer_id)
WHERE event_type = 'deleted' AND o.committed_at < e.committed_at
  AND e.committed_at < least((FROM cutoff), first_capture_at, first_fulfilled_at)
GROUP BY ALL
