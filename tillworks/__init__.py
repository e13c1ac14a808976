"""Retail analytics on Spark: from raw shop feeds to a star schema, marts, data quality checks and reports."""

__version__ = "0.1.0"
