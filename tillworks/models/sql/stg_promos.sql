SELECT try_cast(regexp_extract(promo_start_date, '^\d\d\d\d-\d\d-\d\d$') AS DATE) AS promo_start_date,
    try_cast(regexp_extract(promo_end_date, '^\d\d\d\d-\d\d-\d\d$') AS DATE) AS promo_end_date,
    item_key, promo_type, whole{discount_in_percentage} AS discount_percentage
FROM promos
