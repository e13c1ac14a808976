SELECT customer_key, min(order_date) AS first_purchase_date, max(order_date) AS last_purchase_date,
    min(order_date) AS customer_since_date,
    CAST(DATE '2024-02-01' - min(order_date) AS INTEGER) AS days_since_first_purchase,
    CAST(DATE '2024-02-01' - max(order_date) AS INTEGER) AS days_since_last_purchase
FROM stg_purchase_logs
WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_key
