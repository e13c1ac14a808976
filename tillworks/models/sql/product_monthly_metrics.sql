SELECT item_category, item_key, last(item_name_en ORDER BY time_order_received_utc) AS item_name_en,
    last(brand_name ORDER BY time_order_received_utc) AS brand_name, year, quarter, month, month_name, season,
    sum(paid) AS revenue, sum(line_item_value_before_discount) AS revenue_before_discount,
    sum(discount_amount) AS total_discount_amount,
    cents{100 * total_discount_amount / nullif(revenue_before_discount, 0)} AS discount_percentage,
    sum(item_count)::BIGINT AS quantity_sold, count(DISTINCT purchase_key) AS purchase_count,
    count(DISTINCT customer_key) AS customer_count, cents{quantity_sold / purchase_count} AS avg_quantity_per_purchase,
    cents{revenue / nullif(quantity_sold, 0)} AS revenue_per_unit,
    cents{revenue / nullif(customer_count, 0)} AS revenue_per_customer,
    sum(IF(is_on_promotion, item_count, 0))::BIGINT AS quantity_on_promotion,
    sum(IF(is_on_promotion, paid, 0)) AS revenue_on_promotion,
    count(*) FILTER (is_on_promotion) AS purchases_with_promotion,
    cents{100 * quantity_on_promotion / nullif(quantity_sold, 0)} AS promotion_quantity_percentage,
    cents{100 * revenue_on_promotion / nullif(revenue, 0)} AS promotion_revenue_percentage,
    cents{100 * purchases_with_promotion / purchase_count} AS promotion_purchase_percentage,
    cents{avg(price)} AS avg_price, min(price) AS min_price, max(price) AS max_price,
    cents{avg(product_price_incl_vat)} AS avg_base_price
FROM (SELECT *, line_item_value_after_discount AS paid, unit_price_at_purchase AS price FROM mart_sales_summary)
WHERE year IS NOT NULL
GROUP BY item_category, item_key, year, quarter, month, month_name, season
