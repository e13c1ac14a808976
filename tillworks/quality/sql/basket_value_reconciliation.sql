SELECT purchase_key, l.order_date, count(*) AS staged_lines, count(line_item_value_after_discount) AS priced_lines,
    l.total_basket_value AS logged_value, sum(line_item_value_after_discount) AS priced_value,
    logged_value - priced_value AS difference
FROM stg_purchase_logs l
LEFT JOIN fact_purchase_line_items USING (purchase_key, item_key)
GROUP BY purchase_key, l.order_date, l.total_basket_value
HAVING (100 * abs(difference) <= priced_lines) IS NOT TRUE
