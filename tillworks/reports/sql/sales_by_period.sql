SELECT ['all', 'year', 'quarter', 'month'][depth + 1] AS period_level, IF(depth > 0, s.year, NULL) AS year,
    IF(depth > 1, s.quarter, NULL) AS quarter, IF(depth > 2, s.month, NULL) AS month,
    sum(line_item_value_after_discount) AS revenue, sum(item_count)::BIGINT AS items_sold,
    sum(promoted_count)::BIGINT AS items_on_promo, count(*) FILTER (once) AS purchases,
    count(DISTINCT customer_key) AS customers
FROM (SELECT *, unnest(range(4)) AS depth FROM numbered_sales WHERE year IS NOT NULL) s
GROUP BY ALL
