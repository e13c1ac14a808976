SELECT m.year, m.month, coalesce(e.customer_segment_at_end_of_month, 'No Purchases') AS from_segment,
    m.customer_segment_at_end_of_month AS to_segment, count(*) AS customer_count,
    count(*) FILTER (m.month_start_date > e.month_end_date + 1) AS returned_after_gap
FROM mart_customer_monthly_summary m
ASOF LEFT JOIN mart_customer_monthly_summary e
    ON m.customer_key = e.customer_key AND m.month_start_date > e.month_start_date
GROUP BY ALL
