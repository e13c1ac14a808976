WITH chosen AS (
    SELECT DISTINCT ON (log_item_id) *
    FROM parsed_item_rows
    ORDER BY log_item_id, raw_price > 0 DESC, landed_at DESC, payload, item_key, time_log_created_utc
)
SELECT log_item_id, item_key, time{time_log_created_utc} AS time_log_created_utc,
    doc ->> 'brand_name' AS brand_name, doc ->> 'item_category' AS item_category,
    coalesce(
        list_filter(json_extract(doc, '$.name[*]'), lambda n: (n ->> 'lang') = 'en')[1] ->> 'value',
        doc ->> '$.name[0].value'
    ) AS item_name_en,
    money{offer ->> 'product_base_price'} AS product_price_incl_vat,
    cents{100 * product_price_incl_vat / nullif(100.0 + round(try_cast(offer ->> 'vat_rate_in_percent' AS DOUBLE)), 0)}
        AS product_price_excl_vat,
    whole{offer ->> 'vat_rate_in_percent'} AS vat_rate_percent, offer ->> 'currency' AS currency,
    whole{doc ->> 'weight_in_grams'} AS weight_grams, whole{doc ->> 'number_of_units'} AS number_of_units,
    time{doc ->> 'time_item_created_in_source_utc'} AS time_item_created_source_utc
FROM chosen
