WITH run_1 AS (SELECT * FROM load_runs WHERE load_run = 1),
    run_2 AS (SELECT * FROM load_runs WHERE load_run = 2),
    run_3 AS (SELECT * FROM load_runs WHERE load_run = 3),
    at_first AS (SELECT * FROM stg_purchase_logs WHERE false),
    after_1 AS MATERIALIZED (SELECT * FROM purchase_load_step[stored=at_first, this_run=run_1]),
    after_2 AS MATERIALIZED (SELECT * FROM purchase_load_step[stored=after_1, this_run=run_2])
SELECT * FROM purchase_load_step[stored=after_2, this_run=run_3]
