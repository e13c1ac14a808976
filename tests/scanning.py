"""Test helper for inspecting a query's file scan metrics."""

from pyspark.sql import DataFrame


def count_scanned_rows(df: DataFrame) -> int:
    """Run a filtered scan and return the number of rows the Parquet reader output before the filter was applied."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
