WITH dates AS (
    SELECT make_date(2023 + n // 12, n % 12 + 1, 1) AS as_of_date FROM range(18) months(n)
), seen AS (
    SELECT as_of_date, customer_key, max(order_date) AS last_purchase_date,
        (as_of_date - max(order_date))::INTEGER AS idle
    FROM dates
    JOIN stg_purchase_logs ON order_date <= as_of_date
    WHERE customer_key IS NOT NULL
    GROUP BY as_of_date, customer_key
), totals AS (
    SELECT seen.*, count(purchase_key) AS orders, coalesce(sum(total_order_value), 0) AS revenue
    FROM seen
    LEFT JOIN fact_purchases p ON p.customer_key = seen.customer_key AND order_date <= as_of_date
    GROUP BY ALL
)
SELECT as_of_date, customer_key, last_purchase_date, idle AS days_since_last_purchase, recency_category,
    orders AS total_purchases, revenue AS total_revenue, segment AS customer_segment,
    coalesce(value_segment, 'Very High Value') AS customer_value_segment,
    value_segment IS NULL AND idle > 30 AS is_at_risk
FROM totals
JOIN frequency_segments ON orders BETWEEN fewest AND most
JOIN idle_bands ON idle BETWEEN fewest_days AND most_days
LEFT JOIN value_segments ON revenue BETWEEN least_revenue AND most_revenue
