SELECT landed_at::DATE AS landed_date, count(*) AS row_count, count(*) - count(ordered_at) AS unreadable_times,
    count(*) FILTER (ordered_at < landed_at - INTERVAL 24 HOUR) AS late_rows,
    count(*) - count(customer_key) AS null_customers,
    count(*) - count(*) FILTER (json_array_length(try_cast(item_basket_description AS JSON)) > 0) AS unusable_baskets,
    floor(max(epoch_us(landed_at) - epoch_us(ordered_at)) * 0.000001)::BIGINT AS max_delay_seconds
FROM (SELECT *, time{time_order_received_utc} AS ordered_at FROM purchase_logs)
GROUP BY ALL
