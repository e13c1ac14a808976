WITH rated AS (
    SELECT *, revenue_growth_mom_pct AS own, category_total_growth_pct AS peers, revenue_percentile AS standing
    FROM product_monthly_metrics m
    JOIN (SELECT * RENAME (item_category AS category) FROM product_monthly_growth) g USING (item_key, year, month)
    WHERE item_category IS NOT DISTINCT FROM category
)
SELECT * EXCLUDE (category, own, peers, standing),
    CASE WHEN revenue_previous_month IS NULL THEN 'New' WHEN peers IS NULL THEN NULL
        WHEN own > peers + 15 THEN 'Accelerating' WHEN own > peers THEN 'Outperforming'
        WHEN own > peers - 15 THEN 'On Track' ELSE 'Decline vs Category' END AS growth_trend,
    CASE WHEN revenue_previous_month IS NULL THEN 'New' WHEN peers IS NULL THEN NULL
        WHEN standing >= 0.9 AND own IS NOT NULL THEN IF(own > peers, 'Star Product', 'Anchor (Cash Cow)')
        WHEN standing < 0.5 AND purchase_count >= 10 AND IF(peers > 0, own >= 2 * peers, own > 0) THEN 'Rising Trend'
        ELSE 'Underperformer' END AS performance_category
FROM rated
