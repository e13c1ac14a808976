SELECT CASE
        WHEN item_key IS NULL THEN 'no_item_key' WHEN l.order_date IS NULL THEN 'no_order_time'
        WHEN item_key NOT IN (SELECT item_key FROM dim_items) THEN 'unknown_item'
        WHEN s.order_date IS NULL THEN 'no_valid_version' WHEN s.year IS NULL THEN 'outside_calendar'
        WHEN s.customer_key IS NULL THEN 'no_customer' ELSE 'kept' END AS outcome,
    count(*) AS line_count, count(DISTINCT purchase_key) AS purchase_count, sum(l.item_count)::BIGINT AS item_count
FROM stg_purchase_logs l
LEFT JOIN mart_sales_summary s USING (purchase_key, item_key)
GROUP BY 1
