-- The monthly customer mart after this_run, given the one stored before it.
WITH visible AS (SELECT purchase_key FROM settled_purchases WHERE load_run <= (SELECT load_run FROM this_run)),
    orders AS (SELECT * FROM fact_purchases SEMI JOIN visible USING (purchase_key)),
    lines AS (SELECT * FROM fact_purchase_line_items SEMI JOIN visible USING (purchase_key)),
    known AS (SELECT * FROM customers_after_runs WHERE load_run = (SELECT load_run FROM this_run))
SELECT DISTINCT ON (customer_key, year, month) *
FROM (
    SELECT *, (SELECT load_run FROM this_run) AS load_run
    FROM mart_customer_monthly_metrics[fact_purchases=orders, fact_purchase_line_items=lines, dim_customers=known]
    WHERE month_start_date >= (SELECT coalesce(max(month_start_date), '-infinity') FROM stored)
    UNION ALL BY NAME
    SELECT * FROM stored
)
ORDER BY load_run DESC
