WITH RECURSIVE links AS (
    SELECT unnest([item_a, item_b]) AS here, unnest([item_b, item_a]) AS there
    FROM product_cooccurrence
    WHERE pair_purchases >= 5 AND pair_purchases >= 0.03 * (purchases_a + purchases_b - pair_purchases)
), reachable AS (
    SELECT item_key, item_key AS reached FROM fact_purchase_line_items
    UNION
    SELECT item_key, there FROM reachable JOIN links ON here = reached
)
SELECT item_key, min(reached) AS group_key, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE here = item_key) AS link_count
FROM reachable
GROUP BY item_key
