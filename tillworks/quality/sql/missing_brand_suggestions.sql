SELECT log_item_id, item_key, item_name_en, item_category, (
    SELECT max(b.brand_name)
    FROM stg_item_logs b
    WHERE b.brand_name != ''
        AND (starts_with(v.item_name_en || ' ', b.brand_name || ' ')
            OR starts_with(v.item_name_en, b.brand_name || ','))
) AS suggested_brand
FROM stg_item_logs v
WHERE brand_name IS NULL
