SELECT item_category, year, month, season, sum(line_item_value_after_discount) AS revenue,
    sum(item_count)::BIGINT AS quantity_sold, count(DISTINCT item_key) AS product_count,
    count(DISTINCT purchase_key) AS purchase_count, count(DISTINCT customer_key) AS customer_count,
    cents{quantity_sold / nullif(customer_count, 0)} AS quantity_per_customer,
    cents{100 * revenue / nullif(sum(revenue) OVER (PARTITION BY year, month), 0)} AS revenue_share_pct
FROM mart_sales_summary
WHERE year IS NOT NULL
GROUP BY item_category, year, month, season
