SELECT *, try_cast(payload AS JSON) AS doc, doc -> '$.price_attributes[0]' AS offer,
    try_cast(offer ->> 'product_base_price' AS DECIMAL(38, 18)) AS raw_price
FROM item_logs
