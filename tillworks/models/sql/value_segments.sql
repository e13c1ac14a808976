-- Each segment with its least and most revenue. All other amounts are 'Very High Value'.
SELECT * FROM (VALUES
    ('No Revenue', 0.00, 0.00),
    ('Low Value', 0.01, 190.00),
    ('Medium Value', 190.01, 310.00),
    ('High Value', 310.01, 490.00)
) segments(value_segment, least_revenue, most_revenue)
