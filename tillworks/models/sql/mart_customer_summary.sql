WITH totals AS (
    SELECT c.*, count(purchase_key) AS orders, count(*) FILTER (has_promotion_items) AS promoted_orders,
        coalesce(sum(total_order_value), 0) AS revenue, coalesce(sum(total_basket_value), 0) AS baskets,
        coalesce(sum(service_fee), 0) AS service, coalesce(sum(courier_base_fee), 0) AS courier,
        coalesce(sum(total_fees), 0) AS fees, coalesce(sum(promotion_discount_amount), 0) AS discounts,
        coalesce(sum(total_items), 0)::BIGINT AS units,
        coalesce(sum(items_on_promotion_count), 0)::BIGINT AS promoted_units
    FROM dim_customers c
    LEFT JOIN fact_purchases USING (customer_key)
    GROUP BY ALL
)
SELECT customer_key, days_since_first_purchase, days_since_last_purchase, orders AS total_purchases,
    first_purchase_date, last_purchase_date,
    (last_purchase_date - first_purchase_date)::INTEGER AS customer_lifetime_days, segment AS customer_segment,
    coalesce(value_segment, 'Very High Value') AS customer_value_segment,
    revenue AS total_revenue, baskets AS total_basket_value, service AS total_service_fees,
    courier AS total_courier_fees, fees AS total_fees,
    cents{IF(orders = 0, 0, revenue / orders)} AS avg_order_value,
    cents{IF(orders = 0, 0, baskets / orders)} AS avg_basket_value, units AS total_items_purchased,
    cents{IF(orders = 0, 0, units / orders)} AS avg_items_per_order, promoted_units AS total_items_on_promotion,
    discounts AS total_promotion_discounts, promoted_orders AS purchases_with_promotions,
    cents{100 * promoted_orders / nullif(orders, 0)} AS promotion_usage_percentage,
    cents{100 * promoted_units / nullif(units, 0)} AS items_on_promotion_percentage,
    cents{100 * discounts / nullif(baskets, 0)} AS discount_savings_percentage,
    cents{IF(baskets = 0, 0, 100 * fees / baskets)} AS avg_fees_as_percent_of_basket
FROM totals
JOIN frequency_segments ON orders BETWEEN fewest AND most
LEFT JOIN value_segments ON revenue BETWEEN least_revenue AND most_revenue
