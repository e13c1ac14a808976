WITH matched AS (
    SELECT DISTINCT ON (l.purchase_key, l.item_key) l.*, v.* EXCLUDE (item_key), p.* EXCLUDE (item_key),
        p.item_key IS NOT NULL AS is_on_promotion
    FROM stg_purchase_logs l
    JOIN dim_items v ON v.item_key = l.item_key
        AND v.valid_from <= l.time_order_received_utc AND v.valid_to > l.time_order_received_utc
    LEFT JOIN stg_promos p
        ON p.item_key = l.item_key AND p.promo_start_date <= l.order_date AND p.promo_end_date > l.order_date
    ORDER BY l.purchase_key, l.item_key, p.discount_percentage DESC, p.promo_start_date, p.promo_end_date, p.promo_type
)
SELECT *, CAST(product_price_incl_vat AS DECIMAL(30, 6)) AS gross,
    product_price_excl_vat * (100 - discount_percentage::BIGINT) * 0.01 AS discounted_net,
    IF(is_on_promotion, discounted_net * (100 + vat_rate_percent::BIGINT) * 0.01, gross) AS paid,
    cents{paid} AS unit_price_at_purchase, cents{item_count * gross} AS line_item_value_before_discount,
    cents{item_count * paid} AS line_item_value_after_discount,
    cents{IF(is_on_promotion, item_count * (gross - paid), 0)} AS discount_amount
FROM matched
