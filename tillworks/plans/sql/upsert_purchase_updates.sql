WITH both_sides AS (
    SELECT *, false AS from_batch FROM stg_purchase_logs
    UNION ALL BY NAME
    SELECT l.*, courier_tip, true AS from_batch
    FROM stg_purchase_logs[purchase_logs=purchase_updates] l
    JOIN latest_purchase_rows[purchase_logs=purchase_updates] USING (purchase_key)
)
SELECT * EXCLUDE (from_batch),
    IF(from_batch, IF(count(*) OVER line = 2, 'updated', 'inserted'), 'kept') AS merge_action
FROM both_sides
WINDOW line AS (PARTITION BY purchase_key, item_key)
QUALIFY from_batch = max(from_batch) OVER line
