SELECT DISTINCT ON (purchase_key) *
FROM purchase_logs
ORDER BY purchase_key, landed_at DESC
