-- The lines after this_run, given those stored before it.
WITH taken AS (
    SELECT p.*
    FROM purchase_logs p, (SELECT max(time_order_received_utc) AS mark FROM stored)
    WHERE landed_at < (SELECT landed_before FROM this_run) AND (mark IS NULL OR time{time_order_received_utc} > mark)
)
SELECT DISTINCT ON (purchase_key, item_key) *
FROM (
    SELECT *, (SELECT load_run FROM this_run) AS load_run FROM stg_purchase_logs[purchase_logs=taken]
    UNION ALL BY NAME
    SELECT * FROM stored
)
ORDER BY load_run DESC
