SELECT year, month, month_name, sum(courier_base_fee) AS total_courier_costs, count(*) FILTER (once) AS total_purchases,
    cents{avg(courier_base_fee)} AS avg_courier_fee_per_purchase,
    cents{100 * total_courier_costs / nullif(sum(total_basket_value), 0)} AS courier_costs_as_pct_of_basket,
    sum(courier_base_fee) FILTER (once) AS courier_costs_counted_once
FROM numbered_sales
GROUP BY ALL
