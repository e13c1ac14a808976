SELECT customer_key, total_revenue, days_since_last_purchase, customer_lifetime_days
FROM mart_customer_summary
WHERE total_revenue NOT BETWEEN 0 AND 490 AND last_purchase_date < DATE '2024-02-01' - 30
