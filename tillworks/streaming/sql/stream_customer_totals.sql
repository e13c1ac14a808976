SELECT customer_key, count(*) AS purchases, coalesce(sum(money{total_basket_value}), 0) AS basket_value,
    coalesce(sum(money{service_fee}), 0) + coalesce(sum(money{courier_base_fee}), 0) AS fees,
    min(time{time_order_received_utc}) AS first_order_time, max(time{time_order_received_utc}) AS last_order_time
FROM latest_purchase_rows
WHERE customer_key IS NOT NULL
GROUP BY customer_key
