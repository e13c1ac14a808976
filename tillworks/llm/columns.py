"""Helpers for isolating input columns from an operator's temporary columns, and for keying rows with no usable id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    xxhash64,
)

# Content hash of ``text``. Null and the empty string have the same key.
TEXT_KEY = "unhex(substr(sha2(coalesce(text, ''), 256), 1, 32))"


def wrap_row(df: DataFrame, /, **columns: str | Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add temporary columns alongside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(_to_aliased_column(name, value) for name, value in columns.items()),
    )


def unwrap_row(df: DataFrame, /, *kept: str, **columns: str | Column) -> DataFrame:
    """Flatten the ``row`` struct and add result columns, replacing in place any input columns with the same names."""
    result_cols = {
        name.lower(): _to_aliased_column(name, value)
        for name, value in {**dict(zip(kept, kept)), **columns}.items()
    }
    input_cols = [
        result_cols.pop(name.lower(), col("row")[name].alias(name))
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*input_cols, *result_cols.values())


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any existing columns with the same names.

    Using a generator ensures the fields are evaluated once, however often downstream filters and lambdas use them.
    """
    fields = inline(array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(column(name) for name in df.columns if name.lower() not in field_names),
        fields,
    )


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def row_hash(*values: Column, seed: int = 0) -> Column:
    """Compute a 64-bit hash of values of any type, distinguishing null from empty."""
    return xxhash64(
        lit(seed),
        *(part for value in values for part in (value.isNull(), value.cast("string"))),
    )


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``.

    A plain alias is not enough: the optimizer may inline it into a lambda, which then recomputes it for each element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def extract_host(url_col: str) -> Column:
    """Extract each URL's lowercase host, without user info or port, or null if it has none. The scheme is optional."""
    host = regexp_extract(
        column(url_col),
        r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?(\[.*?\]|[^/?#:\s]*)",
        1,
    )
    return nullif(lower(host), lit(""))


def _to_aliased_column(name: str, value: str | Column) -> Column:
    return (expr(value) if isinstance(value, str) else value).alias(name)
