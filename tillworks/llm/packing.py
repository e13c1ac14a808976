"""Pack document chunks into training sequences, using non-negative least squares to reduce padding."""

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from tillworks.llm.columns import wrap_row, column, unwrap_row, row_hash
from tillworks.llm.packing_plan import Run, plan_sequences
from tillworks.llm.tokens import ID_TYPE
from tillworks.operators.frames import (
    with_columns,
    project,
    repartition_for_explode,
    aggregate_by,
)
from tillworks.sources.scratch import materialize

# Chunks are ranked within hash buckets. Each length gets buckets in proportion to its frequency, to avoid skew.
_NUM_BUCKETS = 8192


def pack_pieces(
    chunks: DataFrame, window: int, classes: int = 512, depth: int = 3
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, so that no sequence exceeds the window.

    Sequences are numbered from 0, and their chunks are contiguous from offset 0. Only length counts are collected
    to the driver. :func:`plan_sequences` maps the ranks within each length to sequence positions, and that plan,
    whose size is bounded by the window, is broadcast.

    Chunks of equal length are ranked by row hash, so the result doesn't depend on input order or partitioning.
    Duplicate rows are each packed, empty input gives empty output, and all other columns pass through. Raises
    ``ValueError`` if a length is null or outside 1 to ``window``; ``tokens.tokenize_and_chunk`` never produces these.
    """
    hash_expr = row_hash(*map(column, chunks.columns))
    materialized = materialize(
        wrap_row(chunks, length="bigint(length)", ticket=hash_expr), compression="zstd"
    )
    length_counts = materialized.groupBy(
        expr(f"IF(length BETWEEN 1 AND {window}, length, NULL)")
    ).count()
    histogram = dict(map(tuple, length_counts.collect()))
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {window}"
        )

    spark = chunks.sparkSession
    total = sum(histogram.values())
    runs = _create_integer_df(
        spark, plan_sequences(histogram, window, classes, depth), Run._fields
    )

    bucket_counts = [
        (length, -(-count * _NUM_BUCKETS // total))
        for length, count in histogram.items()
    ]
    joined = materialized.join(
        broadcast(_create_integer_df(spark, bucket_counts, ["length", "lanes"])),
        "length",
    )
    bucketed = with_columns(joined, lane="pmod(ticket, lanes)")
    overlap_expr = "first_rank < lane_end AND lane_start < first_rank + pieces"
    bucket_runs = (
        _compute_bucket_ranks(bucketed)
        .join(broadcast(runs), "length")
        .filter(overlap_expr)
    )
    ranked = with_columns(
        repartition_for_explode(bucketed, "length", "lane"),
        in_lane="row_number() OVER (PARTITION BY length, lane ORDER BY ticket) - 1",
    )
    matched = with_columns(
        ranked.join(broadcast(bucket_runs), ["length", "lane"]),
        in_run="lane_start + in_lane - first_rank",
    )
    return unwrap_row(
        matched.filter("in_run >= 0 AND in_run < pieces"),
        sequence_id="first_sequence + in_run DIV per_sequence",
        offset="first_offset + in_run % per_sequence * length",
    )


def assemble_sequences(packed: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``, ready for a data loader.

    ``ids`` holds exactly ``window`` token ids, right-padded with ``pad_id``. ``doc_ids`` and ``lengths`` list the
    chunks in order, as needed to build an attention mask.
    """
    pad_hex = pad_id.to_bytes(ID_TYPE.itemsize, "little").hex()
    chunks_expr = "sort_array(collect_list(struct(offset, doc_id, length, ids)))"
    return project(
        aggregate_by(
            packed,
            ["sequence_id"],
            pieces=chunks_expr,
            unused=f"int({window} - sum(length))",
        ),
        "sequence_id",
        ids=f"unhex(array_join(transform(pieces, piece -> hex(piece.ids)), '') || repeat('{pad_hex}', unused))",
        doc_ids="pieces.doc_id",
        lengths="pieces.length",
    )


def _compute_bucket_ranks(bucketed: DataFrame) -> DataFrame:
    """Return each bucket's rank range within its length. Collects at most ``_NUM_BUCKETS`` rows plus one per length."""
    next_rank, rank_ranges = Counter(), []
    for length, bucket, size in sorted(
        bucketed.groupBy("length", "lane").count().collect()
    ):
        rank_ranges.append(
            (length, bucket, next_rank[length], next_rank[length] + size)
        )
        next_rank[length] += size
    return _create_integer_df(
        bucketed.sparkSession, rank_ranges, ["length", "lane", "lane_start", "lane_end"]
    )


def _create_integer_df(
    spark: SparkSession, rows: Sequence[Sequence[int]], names: Sequence[str]
) -> DataFrame:
    columns = {
        name: pa.array([row[index] for row in rows], pa.int64())
        for index, name in enumerate(names)
    }
    return spark.createDataFrame(pa.table(columns))
