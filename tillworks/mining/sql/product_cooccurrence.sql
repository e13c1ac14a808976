WITH lines AS (
    SELECT purchase_key, item_key, count(*) OVER (PARTITION BY item_key) AS sold,
        count(DISTINCT purchase_key) OVER () AS everything
    FROM fact_purchase_line_items
)
SELECT a.item_key AS item_a, b.item_key AS item_b, count(*) AS pair_purchases, a.sold AS purchases_a,
    b.sold AS purchases_b, count(*) / a.sold AS confidence_a_to_b, count(*) / b.sold AS confidence_b_to_a,
    count(*) * a.everything / (a.sold * b.sold) AS lift
FROM lines a
JOIN lines b ON a.purchase_key = b.purchase_key AND a.item_key < b.item_key
GROUP BY a.item_key, b.item_key, a.sold, b.sold, a.everything
