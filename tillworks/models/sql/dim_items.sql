WITH changes AS (
    SELECT *, min(time_log_created_utc) OVER (
        PARTITION BY item_key ORDER BY time_log_created_utc, log_item_id ROWS BETWEEN 1 FOLLOWING AND 1 FOLLOWING
    ) AS superseded_at
    FROM stg_item_logs
    WHERE item_key IS NOT NULL AND time_log_created_utc IS NOT NULL
)
SELECT log_item_id, item_key, time_log_created_utc AS valid_from,
    coalesce(superseded_at, TIMESTAMP '9999-12-31') AS valid_to, superseded_at IS NULL AS is_current,
    * EXCLUDE (log_item_id, item_key, time_log_created_utc, superseded_at)
FROM changes
