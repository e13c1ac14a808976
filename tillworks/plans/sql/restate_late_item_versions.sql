WITH punctual AS (
    SELECT * FROM item_logs WHERE (time{time_log_created_utc} < landed_at - INTERVAL 24 HOUR) IS NOT TRUE
)
SELECT purchase_key, item_key, order_date,
    IF(was.purchase_key IS NULL, 'added', IF(now.purchase_key IS NULL, 'removed', 'repriced')) AS change_type,
    was.unit_price_at_purchase AS old_unit_price, now.unit_price_at_purchase AS new_unit_price,
    was.line_item_value_after_discount AS old_line_value, now.line_item_value_after_discount AS new_line_value
FROM fact_purchase_line_items[item_logs=punctual] was
FULL JOIN fact_purchase_line_items now USING (purchase_key, item_key, order_date)
WHERE change_type != 'repriced'
    OR (old_unit_price, old_line_value, was.line_item_value_before_discount, was.discount_amount)
        IS DISTINCT FROM (new_unit_price, new_line_value, now.line_item_value_before_discount, now.discount_amount)
