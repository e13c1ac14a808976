WITH so_far AS (
    SELECT customer_key, m.month_start_date, sum(e.purchases_this_month)::BIGINT AS purchases,
        sum(e.revenue_this_month) AS revenue, sum(e.basket_value_this_month) AS basket_value,
        sum(e.items_purchased_this_month)::BIGINT AS items,
        sum(e.items_on_promotion_this_month)::BIGINT AS items_on_promotion,
        sum(e.promotion_discount_this_month) AS promotion_discount,
        sum(e.purchases_with_promotions_this_month)::BIGINT AS purchases_with_promotions,
        sum(e.service_fees_this_month) AS service_fees, sum(e.courier_fees_this_month) AS courier_fees
    FROM mart_customer_monthly_metrics m
    JOIN mart_customer_monthly_metrics e USING (customer_key)
    WHERE e.month_start_date <= m.month_start_date
    GROUP BY ALL
)
SELECT m.*, purchases AS total_purchases_till_date, revenue AS total_revenue_till_date,
    basket_value AS total_basket_value_till_date, items AS total_items_till_date,
    items_on_promotion AS total_items_on_promotion_till_date, promotion_discount AS total_promotion_discount_till_date,
    purchases_with_promotions AS total_purchases_with_promotions_till_date,
    service_fees AS total_service_fees_till_date, courier_fees AS total_courier_fees_till_date,
    cents{100 * purchases_with_promotions / purchases} AS promotion_usage_percentage_till_date,
    cents{100 * items_on_promotion / nullif(items, 0)} AS items_on_promotion_percentage_till_date,
    cents{100 * promotion_discount / nullif(basket_value, 0)} AS discount_savings_percentage_till_date,
    segment AS customer_segment_at_end_of_month
FROM mart_customer_monthly_metrics m
JOIN so_far USING (customer_key, month_start_date)
JOIN frequency_segments ON purchases BETWEEN fewest AND most
