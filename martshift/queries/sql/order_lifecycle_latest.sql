-- uses: stg_order_lifecycle
SELECT DISTINCT ON (order_id) order_id, state, changed_at
FROM stg_order_lifecycle ORDER BY changed_at DESC, event_id DESC
