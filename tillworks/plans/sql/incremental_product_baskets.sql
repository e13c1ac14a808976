WITH loaded AS (
    SELECT *
    FROM mart_product_baskets
    JOIN settled_purchases USING (purchase_key)
    QUALIFY (order_date <= max(order_date) OVER (ORDER BY load_run RANGE BETWEEN 2 PRECEDING AND 1 PRECEDING))
        IS NOT TRUE
)
SELECT l.* REPLACE (
    c.first_purchase_date AS first_purchase_date, (order_date > c.first_purchase_date) IS TRUE AS is_repeat_purchase
)
FROM loaded l
LEFT JOIN customers_after_runs c USING (customer_key, load_run)
