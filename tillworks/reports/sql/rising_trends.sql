SELECT item_category, item_key, year, month, item_name_en, revenue, revenue_growth_mom_pct, category_total_growth_pct,
    market_share_pct, revenue_percentile
FROM mart_category_product_performance
WHERE performance_category = 'Rising Trend'
QUALIFY row_number() OVER (ORDER BY revenue_growth_mom_pct DESC, item_key, year, month, item_category) <= 10
