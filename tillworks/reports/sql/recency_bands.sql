SELECT recency_category, band_order, count(*) AS customer_count, avg(total_revenue) AS avg_revenue,
    avg(total_purchases) AS avg_purchases
FROM mart_customer_summary
JOIN idle_bands ON days_since_last_purchase BETWEEN fewest_days AND most_days
GROUP BY ALL
