WITH contents AS (
    SELECT purchase_key, year, quarter, month, season, is_weekend, first_purchase_date, delivery_distance_category,
        listagg(item_name_en, ' | ' ORDER BY item_key) AS item_names_list,
        listagg(item_key ORDER BY item_key) AS item_keys_list,
        listagg(DISTINCT item_category, ' | ' ORDER BY item_category) AS categories_list,
        count(DISTINCT item_category) AS categories, count(*) FILTER (is_on_promotion) AS promoted_lines,
        cents{avg(item_count)} AS mean_count, max(item_count) AS top_count
    FROM mart_sales_summary
    GROUP BY ALL
)
SELECT purchase_key, customer_key, order_date, year, quarter, month, season, is_weekend, first_purchase_date,
    coalesce(order_date > first_purchase_date, false) AS is_repeat_purchase, item_names_list, item_keys_list,
    categories_list, categories AS unique_categories_in_basket, basket_size,
    CASE categories WHEN 1 THEN 'Single Category' WHEN 2 THEN 'Two Categories' ELSE 'Multi-Category' END
        AS basket_category_diversity,
    total_basket_value, total_order_value, total_items, unique_items, items_on_promotion_count,
    promotion_discount_amount, has_promotion_items, promoted_lines AS line_items_on_promotion,
    mean_count AS avg_item_quantity_per_line_item, top_count AS max_item_quantity_in_basket,
    delivery_distance_meters, delivery_distance_category, service_fee, courier_base_fee, total_fees,
    time_order_received_utc
FROM fact_purchases
JOIN contents USING (purchase_key)
JOIN basket_sizes ON unique_items BETWEEN fewest AND most
