SELECT date, year(date)::INTEGER AS year, quarter(date)::INTEGER AS quarter, month(date)::INTEGER AS month,
    weekofyear(date)::INTEGER AS week, dayofweek(date)::INTEGER AS day_of_week, day(date)::INTEGER AS day_of_month,
    dayofyear(date)::INTEGER AS day_of_year, isodow(date) > 5 AS is_weekend, season, monthname(date) AS month_name,
    dayname(date) AS day_name
FROM (SELECT DATE '2022-01-01' + CAST(n AS INTEGER) AS date FROM range(DATE '2026-01-01' - DATE '2022-01-01') days(n))
JOIN seasons ON list_contains(months, month(date))
