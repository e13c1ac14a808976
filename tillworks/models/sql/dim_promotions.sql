SELECT promo_start_date, promo_end_date, promo_end_date - 1 AS promo_end_date_exclusive,
    * EXCLUDE (promo_start_date, promo_end_date)
FROM stg_promos
