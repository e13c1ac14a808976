SELECT year, quarter, sum(promoted_count)::BIGINT AS items_on_promo,
    cents{100 * sum(promoted_count) / nullif(sum(item_count), 0)} AS promotion_percentage,
    sum(discount_amount) AS discount_cost
FROM numbered_sales
GROUP BY ALL
