WITH loaded AS (SELECT * EXCLUDE (load_run) FROM incremental_purchase_logs),
    only_old AS (SELECT * FROM loaded EXCEPT SELECT * FROM stg_purchase_logs),
    only_new AS (SELECT * FROM stg_purchase_logs EXCEPT SELECT * FROM loaded)
SELECT purchase_key, item_key, IF(count(*) = 2, 'stale', IF(max(fresh), 'missing', 'extra')) AS drift,
    last(order_date ORDER BY fresh) AS order_date,
    max(item_count) FILTER (NOT fresh) AS old_item_count, max(item_count) FILTER (fresh) AS new_item_count,
    max(total_basket_value) FILTER (NOT fresh) AS old_basket_value,
    max(total_basket_value) FILTER (fresh) AS new_basket_value
FROM (SELECT *, false AS fresh FROM only_old UNION ALL SELECT *, true FROM only_new)
GROUP BY purchase_key, item_key
