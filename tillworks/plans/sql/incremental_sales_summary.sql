WITH marked AS (
    SELECT *, max(time_order_received_utc) OVER (ORDER BY load_run RANGE BETWEEN 2 PRECEDING AND 1 PRECEDING) AS mark
    FROM mart_sales_summary
    JOIN settled_purchases USING (purchase_key)
)
SELECT l.* EXCLUDE (mark) REPLACE (
    c.first_purchase_date AS first_purchase_date, c.last_purchase_date AS last_purchase_date,
    c.customer_since_date AS customer_since_date, c.days_since_first_purchase AS days_since_first_purchase,
    c.days_since_last_purchase AS days_since_last_purchase,
    (order_date = c.first_purchase_date) IS TRUE AS is_first_purchase
)
FROM marked l
LEFT JOIN customers_after_runs c USING (customer_key, load_run)
WHERE mark IS NULL OR time_order_received_utc > mark
