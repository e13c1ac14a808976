SELECT * FROM (VALUES
    (1, TIMESTAMP '2023-07-15 12:00:00', DATE '2023-07-15'),
    (2, TIMESTAMP '2023-11-15 12:00:00', DATE '2023-11-15'),
    (3, TIMESTAMP 'infinity', DATE '2024-02-01')
) runs(load_run, landed_before, as_of_date)
