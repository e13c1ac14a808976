SELECT item_names_list, count(*) AS sales
FROM mart_product_baskets
WHERE basket_size != 'Single Item' AND item_names_list IS NOT NULL
GROUP BY ALL
ORDER BY sales DESC, item_names_list
LIMIT 10
