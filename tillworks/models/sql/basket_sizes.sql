-- Each size class with its fewest and most different items.
SELECT * FROM (VALUES
    ('Single Item', 1, 1),
    ('Two Items', 2, 2),
    ('Small Basket', 3, 5),
    ('Medium Basket', 6, 10),
    ('Large Basket', 11, 1e18)
) sizes(basket_size, fewest, most)
