SELECT item_category, item_name_en, mean(unit_price_at_purchase) AS avg_price, sum(item_count)::BIGINT AS total_quantity
FROM mart_sales_summary
WHERE year(order_date) >= 2023
GROUP BY ALL
