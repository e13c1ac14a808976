SELECT w.*, (promo_end_date - promo_start_date)::INTEGER AS promo_days,
    coalesce(sum(item_count) FILTER (order_date >= promo_start_date), 0)::BIGINT AS promo_units,
    coalesce(sum(item_count) FILTER (order_date < promo_start_date), 0)::BIGINT AS baseline_units,
    coalesce(sum(discount_amount) FILTER (order_date >= promo_start_date), 0) AS discount_cost,
    IF(baseline_units > 0, (promo_units / promo_days) / (baseline_units / 28), NULL) AS uplift_ratio
FROM (SELECT DISTINCT item_key, promo_start_date, promo_end_date FROM stg_promos) w
LEFT JOIN fact_purchase_line_items l
    ON l.item_key = w.item_key AND order_date BETWEEN promo_start_date - 28 AND promo_end_date - 1
WHERE w.item_key IS NOT NULL AND promo_end_date > promo_start_date
GROUP BY w.item_key, promo_start_date, promo_end_date
