-- Each segment with its display order and its fewest and most purchases.
SELECT * FROM (VALUES
    ('No Purchases', 0, 0, 0),
    ('One-Time Customer', 1, 1, 1),
    ('Occasional Customer', 2, 2, 25),
    ('Regular Customer', 3, 26, 40),
    ('Frequent Customer', 4, 41, 63),
    ('Very Frequent Customer', 5, 64, 1e18)
) segments(segment, segment_order, fewest, most)
