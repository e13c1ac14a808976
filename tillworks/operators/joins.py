"""Equi-join helpers. None forces a broadcast: Spark chooses a broadcast or shuffle join based on input size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillworks.operators.frames import project

BROADCAST_LIMIT_BYTES = 64 * 2**20


def row_size_expr(rows: DataFrame) -> str:
    """Return a SQL expression for an upper bound on a row's broadcast size in bytes. Assumes a flat schema."""
    string_sizes = (
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    return f"({' + '.join([f'{24 * len(rows.columns)}L', *string_sizes])})"


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether a DataFrame with a flat schema fits within ``BROADCAST_LIMIT_BYTES``. Triggers a scan."""
    [(size_bytes,)] = rows.selectExpr(
        f"coalesce(sum({row_size_expr(rows)}), 0)"
    ).collect()
    return size_bytes <= BROADCAST_LIMIT_BYTES


def lookup(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows with skewed keys to a dimension so that adaptive query execution can split skewed partitions.

    Spark splits a skewed join only if it shuffles both sides for that join. A dimension that was just
    aggregated by the join key needs no shuffle, which would leave a hot key's rows in a single task.
    Rebalancing the dimension discards its partitioning and keeps the join eligible for skew optimization.
    """
    return rows.join(dimension.hint("rebalance"), list(keys), how)


def join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality, keeping one copy of each join key."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {other_key}" for key, other_key in key_aliases.items()
    )
    return rows.join(
        other.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


def find_changed_rows(
    old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the keys whose ``columns`` differ between two snapshots of a table.

    Each row includes the structs ``old`` and ``new``. A struct is null if the key is missing from that snapshot.
    """
    value_struct = f"struct({', '.join(columns)})"
    key_struct = f"struct({', '.join(keys)})"
    joined = project(old, _key=key_struct, old=value_struct).join(
        project(new, _key=key_struct, new=value_struct), "_key", "full"
    )
    return joined.filter("NOT old <=> new").selectExpr("_key.*", "old", "new")
