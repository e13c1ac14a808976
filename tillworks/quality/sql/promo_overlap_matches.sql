SELECT purchase_key, item_key, order_date, p.* EXCLUDE (item_key),
    count(*) OVER (PARTITION BY purchase_key, item_key) AS match_count
FROM stg_purchase_logs
JOIN stg_promos p USING (item_key)
WHERE promo_start_date <= order_date AND order_date < promo_end_date
QUALIFY match_count > 1
