SELECT coalesce(band, 'Very High Promo Usage (75%+)') AS promo_usage_category,
    count(*) AS customer_count,
    cents{100 * sum(purchases_with_promotions) / nullif(sum(total_purchases), 0)} AS avg_promo_usage_pct,
    cents{avg(total_revenue)} AS avg_revenue, cents{avg(total_purchases)} AS avg_purchases,
    cents{avg(discount_savings_percentage)} AS avg_discount_savings_pct
FROM mart_customer_summary
LEFT JOIN promo_usage_bands ON promotion_usage_percentage BETWEEN least_percent AND most_percent
GROUP BY ALL
