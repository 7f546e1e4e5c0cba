-- uses: customer_recency_frequency
SELECT segment, region, count(*) AS customer_count, CAST(sum(total_spend_eur) AS DECIMAL(18, 2)) AS segment_spend_eur
FROM customer_recency_frequency GROUP BY ALL
