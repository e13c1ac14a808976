SELECT p.*, count(purchase_key) AS lines_covered,
    count(purchase_key) FILTER (
        s.promo_start_date = p.promo_start_date AND s.promo_end_date = p.promo_end_date
        AND s.promo_type IS NOT DISTINCT FROM p.promo_type
        AND promo_discount_percentage IS NOT DISTINCT FROM discount_percentage
    ) AS lines_priced,
    CASE WHEN lines_priced > 0 THEN 'applied' WHEN lines_covered > 0 THEN 'outbid'
        WHEN p.promo_end_date - p.promo_start_date IS NULL THEN 'unreadable_window'
        WHEN p.promo_end_date - p.promo_start_date < 1 THEN 'empty_window'
        WHEN p.item_key IN (SELECT item_key FROM dim_items) THEN 'no_sales' ELSE 'unknown_item' END AS outcome
FROM (SELECT *, count(*) AS copies FROM stg_promos GROUP BY ALL) p
LEFT JOIN mart_sales_summary s
    ON s.item_key = p.item_key AND order_date BETWEEN p.promo_start_date AND p.promo_end_date - 1
GROUP BY 1, 2, 3, 4, 5, 6
