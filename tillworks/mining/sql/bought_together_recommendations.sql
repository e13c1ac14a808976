WITH directed AS (
    SELECT item_a AS item, item_b AS partner, pair_purchases, confidence_a_to_b AS confidence FROM product_cooccurrence
    UNION ALL
    SELECT item_b, item_a, pair_purchases, confidence_b_to_a FROM product_cooccurrence
)
SELECT item AS item_key,
    (row_number() OVER (PARTITION BY item ORDER BY pair_purchases DESC, partner))::INTEGER AS position,
    partner AS recommended_item_key, item_name_en AS recommended_name, pair_purchases, confidence
FROM directed
JOIN dim_items v ON v.item_key = partner AND is_current
QUALIFY position <= 5
