"""Ranking within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from tillworks.operators.frames import with_columns, project, aggregate_by
from tillworks.operators.joins import join_null_safe
from tillworks.sources.scratch import materialize


def top_n(df: DataFrame, n: int, by: str, ties: Sequence[str]) -> DataFrame:
    """Return the top ``n`` rows, sorted on ``by`` descending and then ``ties`` ascending, with nulls last."""
    return df.orderBy(desc_nulls_last(by), *map(asc_nulls_last, ties)).limit(n)


def top_n_per_group(
    df: DataFrame, n: int, partition_by: str, order_by: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in ``position``.

    Spark also applies the limit before the shuffle, so each task sends at most ``n`` rows per group.
    """
    ranked = with_columns(
        df,
        position=f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})",
    )
    return ranked.filter(f"position <= {n}")


def with_rank(
    df: DataFrame, by: str, ties: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based global row number in :func:`top_n` order, avoiding a single-partition sort.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by cumulative partition sizes.
    The numbering is materialized eagerly, so task retries can't change it.
    """
    sorted_df = df.orderBy(desc_nulls_last(by), *map(asc_nulls_last, ties))
    indexed_df = materialize(
        with_columns(
            sorted_df, _part="spark_partition_id()", _id="monotonically_increasing_id()"
        )
    )
    partition_stats = aggregate_by(
        indexed_df, ["_part"], _rows="count(*)", _first_id="min(_id)"
    )
    offsets = project(
        partition_stats,
        "_part",
        _shift="sum(_rows) OVER (ORDER BY _part) - _rows - _first_id + 1",
    )
    return with_columns(
        indexed_df.join(offsets, "_part"), **{output_column: "_id + _shift"}
    ).drop("_part", "_id", "_shift")


def with_percent_rank(
    df: DataFrame,
    group_columns: Sequence[str],
    amount_column: str,
    output_column: str,
    bucket_width: int = 1000,
) -> DataFrame:
    """Add the ``percent_rank`` of a monetary amount within each group, with nulls ranked highest.

    A plain window would sort each group in one task. Instead, rows are counted per distinct amount, and amounts are
    binned into fixed-width buckets of at most ``100 * bucket_width`` distinct values. A row's rank is the row count
    of all lower buckets plus the number of lower-valued rows in its own bucket. ``df`` is read twice.
    """
    partition_by = ", ".join(group_columns)
    amount_counts = with_columns(
        aggregate_by(df, [*group_columns, amount_column], _rows="count(*)"),
        _band=f"floor({amount_column} / {bucket_width})",
    )
    bucket_offsets = project(
        aggregate_by(amount_counts, [*group_columns, "_band"], _rows="sum(_rows)"),
        *group_columns,
        "_band",
        _in_lower_bands=f"sum(_rows) OVER (PARTITION BY {partition_by} ORDER BY _band NULLS LAST) - _rows",
        _in_group=f"sum(_rows) OVER (PARTITION BY {partition_by})",
    )
    ranks_in_bucket = with_columns(
        amount_counts,
        _below=f"sum(_rows) OVER (PARTITION BY {partition_by}, _band ORDER BY {amount_column}) - _rows",
    )
    percent_ranks = project(
        join_null_safe(
            ranks_in_bucket, bucket_offsets, [*group_columns, "_band"], "inner"
        ),
        *group_columns,
        amount_column,
        **{output_column: "(_in_lower_bands + _below) / greatest(_in_group - 1, 1)"},
    )
    return join_null_safe(df, percent_ranks, [*group_columns, amount_column], "inner")
