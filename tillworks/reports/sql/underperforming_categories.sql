SELECT item_category, sum(revenue) AS total_revenue, mean(revenue_growth_mom_pct) AS avg_growth_rate,
    count(DISTINCT item_key) AS underperforming_products
FROM mart_category_product_performance
WHERE performance_category = 'Underperformer'
GROUP BY ALL
