SELECT customer_key, customer_segment, total_purchases, total_revenue, promotion_usage_percentage,
    items_on_promotion_percentage, discount_savings_percentage
FROM mart_customer_summary
WHERE promotion_usage_percentage >= 20
