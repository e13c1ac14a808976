-- A line is loaded if it is dated after everything that earlier runs saw.
WITH loaded AS (
    SELECT customer_key, order_date, load_run AS loaded_in
    FROM stg_purchase_logs
    JOIN settled_purchases USING (purchase_key)
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
    QUALIFY (order_date <= max(order_date) OVER (ORDER BY load_run RANGE BETWEEN 2 PRECEDING AND 1 PRECEDING))
        IS NOT TRUE
)
SELECT customer_key, min(order_date) AS first_purchase_date, max(order_date) AS last_purchase_date,
    min(order_date) AS customer_since_date, (as_of_date - min(order_date))::INTEGER AS days_since_first_purchase,
    (as_of_date - max(order_date))::INTEGER AS days_since_last_purchase, load_run
FROM loaded
JOIN load_runs ON loaded_in <= load_run
GROUP BY customer_key, load_run, as_of_date
