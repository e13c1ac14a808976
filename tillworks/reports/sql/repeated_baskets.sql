SELECT customer_key, item_keys_list, count(purchase_key) AS repeat_count, mean(total_basket_value) AS avg_value
FROM mart_product_baskets
GROUP BY ALL
HAVING repeat_count > 1
ORDER BY repeat_count DESC, customer_key, item_keys_list
LIMIT 20
