-- uses: booked_amounts
SELECT DISTINCT l.* EXCLUDE (committed_at), eur AS net_eur
FROM order_lines l JOIN booked_amounts ON source = 'line' AND id = order_line_id
