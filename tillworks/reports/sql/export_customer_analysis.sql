SELECT year, month, month_start_date, cohort_month_label, months_since_first_purchase,
    customer_segment_at_end_of_month, is_first_month, count(DISTINCT customer_key) AS active_customers,
    sum(revenue_this_month) AS total_revenue, sum(purchases_this_month)::BIGINT AS total_orders,
    count(*) FILTER (promotion_only_purchase_first_month) AS count_promo_only_new_customers,
    mean(promotion_usage_percentage_till_date) AS avg_promo_reliance
FROM mart_customer_monthly_summary
GROUP BY ALL
