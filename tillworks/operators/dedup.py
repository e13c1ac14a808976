"""Deduplication of rows and array entries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillworks.operators.frames import with_columns, union_by_name, aggregate_by
from tillworks.operators.sieve import (
    hash_expr,
    find_duplicate_hashes,
    split_by_bloom_filter,
)
from tillworks.sources.scratch import materialize
from tillworks.sources.sizes import is_large


def ascending_sort_key(*sort_exprs: str) -> str:
    """Build a struct sort key that orders by each expression in turn, ascending with nulls last."""
    fields = (
        f"'null{index}', isnull({expr}), 'value{index}', {expr}"
        for index, expr in enumerate(sort_exprs)
    )
    return f"named_struct({', '.join(fields)})"


def deduplicate_by_key(
    df: DataFrame,
    key: str,
    order_by: str,
    greatest: bool = False,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the least (or greatest) ``order_by`` per key, with all columns or the key and ``columns``.

    Partial aggregation reduces a key's duplicates before the shuffle, however many there are. On a stream
    in update mode, this emits the currently selected row for every key in the micro-batch.
    """
    value_columns = ", ".join(
        f"`{name}`" for name in columns or df.columns if name != key
    )
    agg_function = "max_by" if greatest else "min_by"
    deduplicated_df = aggregate_by(
        df, [key], winner=f"{agg_function}(struct({value_columns}), {order_by})"
    )
    return deduplicated_df.selectExpr(key, "winner.*")


def resolve_duplicates(
    df: DataFrame,
    key: str,
    deduplicate: Callable[[DataFrame], DataFrame],
    transform_unique: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Keep one row per key using ``deduplicate``. ``transform_unique`` must give the same result for unique keys.

    For a large input, the hashes of duplicate keys are computed eagerly, and only candidate duplicates are shuffled.
    """
    if not is_large(df):
        return deduplicate(df)
    candidates_df, unique_df = split_by_bloom_filter(
        df, hash_expr([key]), materialize(find_duplicate_hashes(df, [key]))
    )
    return union_by_name([deduplicate(candidates_df), transform_unique(unique_df)])


def keep_latest(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key. Optimized for inputs where most keys are unique."""
    return resolve_duplicates(
        df,
        key,
        lambda candidates_df: deduplicate_by_key(
            candidates_df, key, order_by, greatest=True
        ),
        lambda unique_df: unique_df,
    )


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its row count as ``copies``. A large input is pre-filtered by key hash."""
    if is_large(df):
        df, _ = split_by_bloom_filter(
            df, hash_expr(key_columns), find_duplicate_hashes(df, key_columns)
        )
    return aggregate_by(df, key_columns, copies="count(*)").filter("copies > 1")


def explode_and_sum(
    df: DataFrame, array_column: str, key: str, amount: str
) -> DataFrame:
    """Explode an array column of ``(key, amount)`` structs into one row per distinct key, summing the amounts.

    Null amounts are ignored, and null keys form one group. Aggregation happens within each row, which is far cheaper
    than grouping the exploded rows: an array with duplicate keys is sorted, and each run of equal keys is summed.
    """
    has_duplicates = f"size({array_column}) > 1 AND size(array_distinct({array_column}.{key})) < size({array_column})"
    sorted_entries_df = with_columns(
        df, _sorted=f"IF({has_duplicates}, sort_array({array_column}), NULL)"
    )
    run_bounds_df = with_columns(
        sorted_entries_df,
        _bounds=f"""filter(sequence(0, array_size(_sorted)), place ->
            place IN (0, size(_sorted)) OR NOT get(_sorted, place).{key} <=> get(_sorted, place - 1).{key})""",
    )
    run_totals_expr = f"""transform(slice(_bounds, 2, size(_bounds)), (stop, run) -> named_struct(
        '{key}', _sorted[stop - 1].{key},
        '{amount}', aggregate(
            transform(sequence(_bounds[run], stop - 1), place -> _sorted[place].{amount}),
            bigint(NULL),
            (total, next) -> coalesce(total + next, total, next))))"""
    return run_bounds_df.selectExpr(
        f"* EXCEPT ({array_column}, _sorted, _bounds)",
        f"inline(coalesce({run_totals_expr}, {array_column}))",
    )
