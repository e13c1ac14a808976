SELECT purchase_key, customer_key, item_key, order_date, d.* EXCLUDE (date),
    item_name_en, item_category, brand_name, product_price_incl_vat, product_price_excl_vat, vat_rate_percent,
    currency, weight_grams, is_current AS item_is_current, c.* EXCLUDE (customer_key),
    coalesce(order_date = first_purchase_date, false) AS is_first_purchase, is_on_promotion, promo_type,
    discount_percentage AS promo_discount_percentage, promo_start_date, promo_end_date, item_count,
    unit_price_at_purchase, line_item_value_before_discount, line_item_value_after_discount, discount_amount,
    delivery_distance_meters, coalesce(distance_class, 'Far') AS delivery_distance_category,
    service_fee, courier_base_fee, total_basket_value, time_order_received_utc,
    service_fee + courier_base_fee AS total_fees,
    cents{100 * (service_fee + courier_base_fee) / nullif(total_basket_value, 0)} AS fees_as_percent_of_basket
FROM priced_lines
LEFT JOIN dim_customers c USING (customer_key)
LEFT JOIN dim_dates d ON d.date = order_date
LEFT JOIN distance_classes ON delivery_distance_meters BETWEEN nearest AND farthest
