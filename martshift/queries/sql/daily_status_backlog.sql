-- uses: cutoff, order_status_history
WITH stays AS (
    SELECT to_status AS status, CAST(timezone('Europe/Berlin', changed_at) AS DATE) AS entered,
           lead(entered) OVER (PARTITION BY order_id ORDER BY changed_at) AS departed,
           CAST(timezone('Europe/Berlin', (FROM cutoff) - INTERVAL 1 MICROSECOND) AS DATE) AS final_day
    FROM order_status_history
)
SELECT CAST(midnight AS DATE) AS day, status, count(*) AS order_count
FROM (
    SELECT status, unnest(generate_series(entered, coalesce(departed - 1, final_day), INTERVAL 1 DAY)) AS midnight
    FROM stays
)
GROUP BY ALL
