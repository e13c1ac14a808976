SELECT purchase_key, customer_key, item_key, order_date, item_count, unit_price_at_purchase,
    line_item_value_before_discount, line_item_value_after_discount, discount_amount, is_on_promotion,
    delivery_distance_meters, service_fee, courier_base_fee, total_basket_value, time_order_received_utc
FROM priced_lines
