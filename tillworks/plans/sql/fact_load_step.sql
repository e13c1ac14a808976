-- The line fact after this_run, given the one stored before it.
WITH known_changes AS (
    SELECT * FROM item_logs WHERE landed_at < (SELECT landed_before FROM this_run)
), visible AS (
    SELECT * FROM purchase_logs
    QUALIFY max(landed_at) OVER (PARTITION BY purchase_key) < (SELECT landed_before FROM this_run)
)
SELECT *, (SELECT load_run FROM this_run) AS load_run
FROM fact_purchase_line_items[item_logs=known_changes, purchase_logs=visible]
WHERE time_order_received_utc > (SELECT coalesce(max(time_order_received_utc), '-infinity') FROM stored)
UNION ALL BY NAME
SELECT * FROM stored
