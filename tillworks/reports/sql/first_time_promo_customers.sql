SELECT count(*) AS first_time_customers,
    count(*) FILTER (promotion_only_purchase_first_month) AS promotion_only_customers,
    count(*) FILTER (has_promotion_items_first_month) AS customers_with_promos,
    cents{avg(promotion_usage_percentage_first_month)} AS avg_promo_usage_pct,
    cents{100 * promotion_only_customers / nullif(first_time_customers, 0)} AS promotion_only_pct
FROM mart_customer_monthly_summary
WHERE months_since_first_purchase = 0
