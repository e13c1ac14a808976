"""DataFrame helpers for projections and aggregations defined with SQL expressions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return df.withColumns({name: expr(sql) for name, sql in columns.items()})


def project(df: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the ``kept`` columns, followed by the aliased SQL expressions in ``columns``."""
    return df.selectExpr(*kept, *(f"{sql} AS {name}" for name, sql in columns.items()))


def aggregate_by(df: DataFrame, keys: Iterable[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates. With no keys, return a single global aggregate row."""
    return df.groupBy(*map(expr, keys)).agg(
        *(expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows across all shuffle partitions ahead of an explode.

    The partition count is explicit, since Spark would otherwise coalesce partitions based on their pre-explode size.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def sort_nulls_last(df: DataFrame, *sort_exprs: str) -> DataFrame:
    """Sort a result for display, ascending with nulls last."""
    return df.orderBy(*(expr(sql).asc_nulls_last() for sql in sort_exprs))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Use on final output, after all exact arithmetic is done."""
    fields = (
        (quoted(field.name), isinstance(field.dataType, DecimalType))
        for field in df.schema
    )
    return df.selectExpr(
        *(
            f"double({name}) AS {name}" if is_decimal else name
            for name, is_decimal in fields
        )
    )
