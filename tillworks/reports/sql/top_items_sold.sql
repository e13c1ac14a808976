SELECT item_category, item_name_en, cents{avg(price)} AS avg_price, min(price) AS min_price, max(price) AS max_price,
    sum(item_count)::BIGINT AS total_quantity_sold, count(DISTINCT purchase_key) AS purchase_count
FROM (SELECT *, unit_price_at_purchase AS price FROM mart_sales_summary WHERE year(order_date) >= 2023)
GROUP BY ALL
ORDER BY total_quantity_sold DESC, item_category, item_name_en
LIMIT 20
