WITH entries AS (
    SELECT *, time{time_order_received_utc} AS ordered_at,
        unnest(json_extract(try_cast(item_basket_description AS JSON), '$[*]')) AS entry
    FROM latest_purchase_rows
)
SELECT purchase_key, customer_key, ordered_at AS time_order_received_utc, CAST(ordered_at AS DATE) AS order_date,
    delivery_distance_line_meters AS delivery_distance_meters, money{service_fee} AS service_fee,
    money{courier_base_fee} AS courier_base_fee, money{total_basket_value} AS total_basket_value,
    entry ->> 'item_key' AS item_key,
    CAST(sum(try_cast(entry ->> 'item_count' AS DECIMAL(18, 0))) AS BIGINT) AS item_count
FROM entries
GROUP BY ALL
