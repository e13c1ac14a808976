-- The sales mart, with one line of each purchase marked to stand for it.
SELECT *, item_key = min(item_key) OVER (PARTITION BY purchase_key) AS once,
    IF(is_on_promotion, item_count, 0) AS promoted_count
FROM mart_sales_summary
