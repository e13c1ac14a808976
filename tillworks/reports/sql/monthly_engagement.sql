SELECT year, month, count(*) AS active_customers, sum(purchases_this_month)::BIGINT AS total_purchases,
    cents{total_purchases / active_customers} AS avg_purchases_per_customer, sum(revenue_this_month) AS total_revenue,
    cents{avg(revenue_this_month)} AS avg_revenue_per_customer
FROM mart_customer_monthly_summary
WHERE year = 2023
GROUP BY ALL
