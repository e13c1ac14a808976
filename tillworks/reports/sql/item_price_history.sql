WITH versions AS (
    SELECT item_key, valid_from, valid_to, product_price_incl_vat AS price,
        product_price_incl_vat IS DISTINCT FROM
            lag(product_price_incl_vat) OVER (PARTITION BY item_key ORDER BY valid_from) AS changed
    FROM dim_items
    WHERE valid_to > valid_from
), periods AS (
    SELECT item_key, min(valid_from) AS valid_from, max(valid_to) AS valid_to, price, count(*) AS version_count,
        lag(price) OVER (PARTITION BY item_key ORDER BY changes) AS previous_price
    FROM (SELECT *, sum(changed::INTEGER) OVER (PARTITION BY item_key ORDER BY valid_from) AS changes FROM versions)
    GROUP BY item_key, changes, price
)
SELECT p.*,
    IF(price > 0 AND previous_price > 0, 100 * (price - previous_price) / previous_price, NULL) AS price_change_pct,
    count(purchase_key) AS purchase_count, coalesce(sum(item_count), 0)::BIGINT AS units,
    coalesce(sum(item_count) FILTER (is_on_promotion), 0)::BIGINT AS promoted_units,
    coalesce(sum(line_item_value_after_discount), 0) AS revenue
FROM periods p
LEFT JOIN fact_purchase_line_items l
    ON l.item_key = p.item_key AND time_order_received_utc >= valid_from AND time_order_received_utc < valid_to
GROUP BY ALL
