SELECT item_category, item_key, year, month, revenue, quantity_sold, purchase_count, revenue_till_date,
    revenue_growth_mom_pct, category_total_growth_pct, market_share_pct, revenue_percentile, growth_trend,
    performance_category
FROM mart_category_product_performance
