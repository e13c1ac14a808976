-- Each recency band with its display order and its fewest and most days since the last purchase.
SELECT * FROM (VALUES
    ('Active (0-7 days)', 1, -1e18, 7),
    ('Recent (8-30 days)', 2, 8, 30),
    ('Inactive (31-90 days)', 3, 31, 90),
    ('Churned (>90 days)', 4, 91, 1e18)
) bands(recency_category, band_order, fewest_days, most_days)
