-- Each band with its least and most percent of purchases. Higher and unknown shares are the top band.
SELECT * FROM (VALUES
    ('No Promo Usage', 0.00, 0.00),
    ('Low Promo Usage (1-24%)', 0.01, 24.99),
    ('Medium Promo Usage (25-49%)', 25.00, 49.99),
    ('High Promo Usage (50-74%)', 50.00, 74.99)
) bands(band, least_percent, most_percent)
