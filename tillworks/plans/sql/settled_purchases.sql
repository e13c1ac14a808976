-- The first run that sees each purchase's last row.
SELECT purchase_key, min(load_run) AS load_run
FROM latest_purchase_rows
JOIN load_runs ON landed_at < landed_before
GROUP BY purchase_key
