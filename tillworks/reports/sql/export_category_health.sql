SELECT year, month, season, item_category, performance_category, count(DISTINCT item_key) AS product_count,
    sum(revenue) AS total_revenue, sum(quantity_sold)::BIGINT AS total_units_sold,
    total_revenue / nullif(total_units_sold, 0) AS avg_realized_price,
    sum(revenue_growth_mom_pct * revenue) / nullif(total_revenue, 0) AS weighted_avg_growth_pct
FROM mart_category_product_performance
GROUP BY ALL
