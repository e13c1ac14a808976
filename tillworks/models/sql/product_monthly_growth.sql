WITH months AS (
    SELECT *, lag(struct_pack(revenue, quantity_sold, customer_count)) OVER product AS earlier
    FROM product_monthly_metrics
    WINDOW product AS (PARTITION BY item_key, item_category ORDER BY 12 * year + month)
)
SELECT item_category, item_key, year, month, earlier.revenue AS revenue_previous_month,
    earlier.quantity_sold AS quantity_previous_month, earlier.customer_count AS customer_count_previous_month,
    cents{100 * (revenue - earlier.revenue) / nullif(earlier.revenue, 0)} AS revenue_growth_mom_pct,
    cents{100 * (quantity_sold - earlier.quantity_sold) / nullif(earlier.quantity_sold, 0)} AS quantity_growth_mom_pct,
    cents{100 * (customer_count - earlier.customer_count) / nullif(earlier.customer_count, 0)}
        AS customer_growth_mom_pct,
    sum(revenue) OVER product AS revenue_till_date, (sum(quantity_sold) OVER product)::BIGINT AS quantity_till_date,
    (sum(customer_count) OVER product)::BIGINT AS customer_count_till_date,
    cents{avg(revenue) OVER product} AS avg_monthly_revenue_till_date,
    cents{avg(quantity_sold) OVER product} AS avg_monthly_quantity_till_date,
    cents{100 * (sum(revenue) OVER peers - sum(earlier.revenue) OVER peers)
        / nullif(sum(earlier.revenue) OVER peers, 0)} AS category_total_growth_pct,
    cents{100 * revenue / nullif(sum(revenue) OVER peers, 0)} AS market_share_pct,
    percent_rank() OVER (peers ORDER BY revenue NULLS LAST) AS revenue_percentile
FROM months
WINDOW product AS (PARTITION BY item_key, item_category ORDER BY 12 * year + month),
    peers AS (PARTITION BY year, month, item_category)
