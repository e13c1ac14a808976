-- The staged item log after this_run, given the one stored before it.
WITH taken AS (
    SELECT i.*
    FROM item_logs i, (SELECT max(time_log_created_utc) AS mark FROM stored)
    WHERE landed_at < (SELECT landed_before FROM this_run) AND (mark IS NULL OR time{time_log_created_utc} > mark)
)
SELECT DISTINCT ON (log_item_id) *
FROM (
    SELECT *, (SELECT load_run FROM this_run) AS load_run FROM stg_item_logs[item_logs=taken]
    UNION ALL BY NAME
    SELECT * FROM stored
)
ORDER BY load_run DESC
