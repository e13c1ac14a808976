"""Data sources and sinks: raw feeds, CSV files, warehouse tables and scratch storage."""
