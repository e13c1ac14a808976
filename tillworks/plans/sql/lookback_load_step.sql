-- The lines after this_run, given those stored before it.
WITH taken AS (
    SELECT p.*
    FROM purchase_logs p, (SELECT max(time_order_received_utc) - INTERVAL 14 DAY AS since FROM stored)
    WHERE landed_at < (SELECT landed_before FROM this_run) AND (since IS NULL OR time{time_order_received_utc} > since)
)
SELECT *, (SELECT load_run FROM this_run) AS load_run FROM stg_purchase_logs[purchase_logs=taken]
UNION ALL BY NAME
SELECT * FROM stored WHERE purchase_key NOT IN (SELECT purchase_key FROM taken)
