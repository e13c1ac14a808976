SELECT item_category, item_key, year, month, item_name_en, revenue_till_date, revenue_growth_mom_pct,
    performance_category
FROM mart_category_product_performance
WHERE performance_category = 'Star Product'
QUALIFY row_number() OVER (ORDER BY revenue_till_date DESC, item_key, year, month, item_category) <= 10
