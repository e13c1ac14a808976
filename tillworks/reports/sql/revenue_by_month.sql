SELECT year, month, month_name, sum(line_item_value_after_discount) AS total_revenue,
    count(*) FILTER (once) AS total_purchases, count(DISTINCT customer_key) AS unique_customers,
    cents{total_revenue / total_purchases} AS avg_revenue_per_purchase
FROM numbered_sales
GROUP BY ALL
