SELECT * EXCLUDE (load_run) FROM customers_after_runs WHERE load_run = 3
