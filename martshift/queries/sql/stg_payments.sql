-- uses: booked_amounts
SELECT DISTINCT p.* EXCLUDE (occurred_at, committed_at), eur AS amount_eur,
       timezone('Europe/Berlin', p.occurred_at) AS occurred_at,
       timezone('Europe/Berlin', p.committed_at) AS committed_at
FROM payment_events p JOIN booked_amounts ON source = 'payment' AND id = payment_id
