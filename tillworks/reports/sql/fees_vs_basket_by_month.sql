SELECT year, month, month_name,
    cents{100 * sum(total_fees) / nullif(sum(total_basket_value), 0)} AS avg_fees_percent_of_basket,
    cents{avg(total_basket_value)} AS avg_basket_value, cents{avg(total_fees)} AS avg_fees,
    count(*) FILTER (once) AS purchase_count,
    cents{100 * sum(total_fees) FILTER (once) / nullif(sum(total_basket_value) FILTER (once), 0)}
        AS fees_percent_counted_once
FROM numbered_sales
GROUP BY ALL
