SELECT item_keys_list, count(purchase_key) AS frequency, mean(total_basket_value) AS avg_basket_value
FROM mart_product_baskets
GROUP BY ALL
ORDER BY frequency DESC, item_keys_list
LIMIT 10
