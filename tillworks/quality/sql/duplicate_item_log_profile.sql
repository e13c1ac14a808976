SELECT pattern, count(*) AS log_ids, sum(copies)::BIGINT AS raw_rows,
    cents{100 * count(*) / (SELECT count(DISTINCT log_item_id) FROM item_logs)} AS pct_of_ids
FROM (
    SELECT count(*) AS copies, CASE
        WHEN copies = 1 THEN 'single' WHEN count(DISTINCT [raw_price]) = 1 THEN 'same_price'
        WHEN bool_or(raw_price IS NULL) THEN 'null_price' WHEN bool_or(raw_price <= 0) THEN 'non_positive_price'
        ELSE 'different_prices' END AS pattern
    FROM parsed_item_rows
    GROUP BY log_item_id
)
GROUP BY pattern
