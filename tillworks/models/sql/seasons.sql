-- Each season with its months.
SELECT * FROM (VALUES
    ('Winter', [12, 1, 2]),
    ('Spring', [3, 4, 5]),
    ('Summer', [6, 7, 8]),
    ('Fall', [9, 10, 11])
) named(season, months)
