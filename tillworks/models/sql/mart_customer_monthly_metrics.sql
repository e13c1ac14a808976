WITH line_months AS (
    SELECT customer_key, last_day(order_date) AS month_end, min(is_on_promotion) AS all_promoted,
        max(is_on_promotion) AS any_promoted,
        cents{100 * sum(IF(is_on_promotion, item_count, 0)) / nullif(sum(item_count), 0)} AS promoted_share
    FROM fact_purchase_line_items
    GROUP BY ALL
), order_months AS (
    SELECT customer_key, last_day(order_date) AS month_end, count(*) AS purchases, sum(total_order_value) AS revenue,
        sum(total_basket_value) AS basket_value, sum(total_items)::BIGINT AS items_purchased,
        sum(items_on_promotion_count)::BIGINT AS items_on_promotion,
        sum(promotion_discount_amount) AS promotion_discount,
        count(*) FILTER (has_promotion_items) AS purchases_with_promotions,
        sum(service_fee) AS service_fees, sum(courier_base_fee) AS courier_fees,
        cents{avg(total_order_value)} AS avg_order_value, cents{avg(total_basket_value)} AS avg_basket_value
    FROM fact_purchases
    WHERE order_date IN (SELECT date FROM dim_dates)
    GROUP BY ALL
), aged AS (
    SELECT *, date_diff('month', first_purchase_date, month_end)::INTEGER AS age
    FROM line_months
    JOIN dim_customers USING (customer_key)
)
SELECT customer_key, year(month_end)::INTEGER AS year, month(month_end)::INTEGER AS month,
    quarter(month_end)::INTEGER AS quarter, date_trunc('month', month_end)::DATE AS month_start_date,
    month_end AS month_end_date, year(first_purchase_date)::INTEGER AS cohort_year,
    month(first_purchase_date)::INTEGER AS cohort_month, left(first_purchase_date::VARCHAR, 7) AS cohort_month_label,
    first_purchase_date, age AS months_since_first_purchase,
    purchases AS purchases_this_month, revenue AS revenue_this_month, basket_value AS basket_value_this_month,
    items_purchased AS items_purchased_this_month, items_on_promotion AS items_on_promotion_this_month,
    promotion_discount AS promotion_discount_this_month,
    purchases_with_promotions AS purchases_with_promotions_this_month, service_fees AS service_fees_this_month,
    courier_fees AS courier_fees_this_month, avg_order_value AS avg_order_value_this_month,
    avg_basket_value AS avg_basket_value_this_month, age = 0 AS is_first_month,
    age = 0 AND all_promoted AS all_items_on_promotion_first_month,
    age = 0 AND any_promoted AS has_promotion_items_first_month,
    age = 0 AND all_promoted AS promotion_only_purchase_first_month,
    IF(age = 0, promoted_share, NULL) AS promotion_usage_percentage_first_month
FROM order_months
JOIN aged USING (customer_key, month_end)
WHERE age >= 0
