SELECT delivery_distance_category, count(*) FILTER (once) AS total_purchases, count(*) AS total_line_items,
    cents{avg(delivery_distance_meters)} AS avg_distance_meters, sum(total_basket_value) AS total_revenue,
    sum(total_basket_value) FILTER (once) AS revenue_counted_once
FROM numbered_sales
GROUP BY ALL
