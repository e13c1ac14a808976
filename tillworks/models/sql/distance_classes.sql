-- Each class with its fewest and most meters. Longer and unknown distances are 'Far'.
SELECT * FROM (VALUES
    ('Very Close', -1e18, 1999),
    ('Close', 2000, 4999),
    ('Medium', 5000, 9999)
) classes(distance_class, nearest, farthest)
