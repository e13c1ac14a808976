WITH RECURSIVE contained AS (
    SELECT purchase_key, [item_key] AS items FROM fact_purchase_line_items
    UNION ALL
    SELECT purchase_key, list_append(items, item_key)
    FROM contained
    JOIN fact_purchase_line_items USING (purchase_key)
    WHERE item_key > items[-1] AND len(items) < 4
    QUALIFY count(*) OVER (PARTITION BY items, item_key) >= 10
)
SELECT items, count(*) AS purchase_count, count(*) / (SELECT count(*) FROM fact_purchases) AS support
FROM contained
GROUP BY items
HAVING purchase_count >= 10
