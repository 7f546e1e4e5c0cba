-- uses: mart_revenue_by_day_currency
SELECT * FROM mart_revenue_by_day_currency
