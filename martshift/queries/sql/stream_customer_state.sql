-- uses: operational_customers
SELECT * EXCLUDE (last_login_ip) FROM operational_customers
