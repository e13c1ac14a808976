SELECT item_category, item_key, year, month, item_name_en, revenue_till_date, revenue_growth_mom_pct,
    category_total_growth_pct, growth_trend, performance_category
FROM mart_category_product_performance
WHERE revenue_percentile >= 0.9 AND category_total_growth_pct - revenue_growth_mom_pct >= 15
