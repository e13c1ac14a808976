WITH split AS (
    SELECT file_name, line_no, len(string_split(line_text, '"')) % 2 = 0 AS open_quote, list_transform(
        regexp_extract_all(line_text || ',', '((?:"[^"]*")*[^,]*),', 1),
        lambda field: nullif(IF(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM purchase_file_lines
    WHERE line_no > 1
), judged AS (
    SELECT file_name, line_no, CASE
        WHEN open_quote OR len(fields) != 8 THEN 'bad_shape'
        WHEN fields[4] IS NOT NULL AND (try_cast(fields[4] AS INTEGER) IS NULL OR fields[4] !~ '[+-]?\d+')
            THEN 'bad_number'
        WHEN list_count(list_filter(
            fields[5:7], lambda field: field !~ '[0-9.eE+-]+' OR isfinite(try_cast(field AS DOUBLE)) IS NOT TRUE
        )) > 0 THEN 'bad_number'
        WHEN fields[2] IS NULL THEN 'missing_key' ELSE 'loaded' END AS status,
        IF(status = 'loaded', fields, NULL) AS kept
    FROM split
)
SELECT file_name, line_no, status, kept[1] AS time_order_received_utc, kept[2] AS purchase_key, kept[3] AS customer_key,
    kept[4]::INTEGER AS delivery_distance_line_meters, kept[5]::DOUBLE AS service_fee,
    kept[6]::DOUBLE AS courier_base_fee, kept[7]::DOUBLE AS total_basket_value, kept[8] AS item_basket_description
FROM judged
