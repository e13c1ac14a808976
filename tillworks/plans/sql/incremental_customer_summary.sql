WITH added AS (
    SELECT p.*
    FROM fact_purchases p
    JOIN settled_purchases s USING (purchase_key)
    WHERE order_date > (
        SELECT coalesce(max(last_purchase_date), '-infinity') FROM customers_after_runs c WHERE c.load_run < s.load_run
    )
), final_customers AS (
    SELECT * FROM incremental_dim_customers
)
SELECT * FROM mart_customer_summary[fact_purchases=added, dim_customers=final_customers]
