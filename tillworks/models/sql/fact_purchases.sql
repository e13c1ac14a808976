SELECT purchase_key, customer_key, order_date, total_basket_value,
    sum(line_item_value_before_discount) AS total_basket_value_before_discounts,
    sum(item_count)::BIGINT AS total_items, count(item_key) AS unique_items,
    sum(IF(is_on_promotion, item_count, 0))::BIGINT AS items_on_promotion_count,
    sum(discount_amount) AS promotion_discount_amount, service_fee, courier_base_fee,
    service_fee + courier_base_fee + total_basket_value AS total_order_value,
    cents{total_basket_value / nullif(total_items, 0)} AS avg_item_price, service_fee + courier_base_fee AS total_fees,
    cents{100 * (service_fee + courier_base_fee) / nullif(total_basket_value, 0)} AS fees_as_percent_of_basket,
    coalesce(items_on_promotion_count > 0, false) AS has_promotion_items,
    delivery_distance_meters, time_order_received_utc
FROM fact_purchase_line_items
GROUP BY purchase_key, customer_key, order_date, total_basket_value, service_fee, courier_base_fee,
    delivery_distance_meters, time_order_received_utc
