SELECT year, quarter, month, month_name, sum(promoted_count)::BIGINT AS items_on_promotion,
    count(*) FILTER (is_on_promotion) AS line_items_on_promotion,
    count(DISTINCT purchase_key) FILTER (is_on_promotion) AS purchases_with_promotions,
    cents{100 * sum(promoted_count) / nullif(sum(item_count), 0)} AS promotion_percentage
FROM numbered_sales
GROUP BY ALL
