"""Jobs that write warehouse tables: full builds, incremental loads and corrections."""
