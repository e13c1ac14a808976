SELECT basket_size, basket_category_diversity, count(*) AS purchase_count,
    avg(total_basket_value) AS avg_basket_value, avg(total_items) AS avg_items
FROM mart_product_baskets
GROUP BY ALL
