"""Scalar SQL expression builders.

Each takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where`` or ``spark.sql``.
The expressions use only built-in functions and do not fail on malformed input.
"""
