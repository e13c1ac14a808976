SELECT cohort_month_label, year, month, months_since_first_purchase, cohort_size, count(*) AS retained_customers,
    cents{100 * count(*) / nullif(cohort_size, 0)} AS retention_rate_pct
FROM (
    SELECT *, count(*) FILTER (is_first_month) OVER (PARTITION BY cohort_year, cohort_month) AS cohort_size
    FROM mart_customer_monthly_summary
)
GROUP BY 1, 2, 3, 4, 5
