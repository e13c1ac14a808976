SELECT customer_segment, segment_order, count(*) AS customer_count, cents{avg(total_purchases)} AS avg_purchases,
    cents{avg(total_revenue)} AS avg_revenue, cents{avg(days_since_last_purchase)} AS avg_days_since_last_purchase,
    count(*) FILTER (total_purchases > 1) AS repeat_customers,
    cents{100 * repeat_customers / customer_count} AS repeat_customer_percentage
FROM mart_customer_summary
JOIN frequency_segments ON segment = customer_segment
GROUP BY ALL
