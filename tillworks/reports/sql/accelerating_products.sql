SELECT item_category, item_key, year, month, item_name_en, revenue, revenue_growth_mom_pct, category_total_growth_pct,
    growth_trend
FROM mart_category_product_performance
WHERE revenue_growth_mom_pct - category_total_growth_pct > 15
QUALIFY row_number() OVER (ORDER BY revenue_growth_mom_pct DESC, item_key, year, month, item_category) <= 20
