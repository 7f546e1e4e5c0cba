-- uses: status_by_clock
SELECT order_id, status FROM status_by_clock WHERE clock = 'instant'
