"""Seeded, uniform shuffle of a larger-than-memory table into shards with equal row counts.

The first pass partitions the rows into memory-sized buckets by a seeded hash. The second shuffles each bucket in
memory. Concatenating the buckets gives a uniformly random permutation of the table.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length

from tillworks.llm.columns import wrap_row, column, unwrap_row, row_hash
from tillworks.llm.tasks import ship_package
from tillworks.operators.frames import (
    with_columns,
    project,
    repartition_for_explode,
    aggregate_by,
)
from tillworks.sources.scratch import materialize

# Block size for the prefix sum over bucket sizes and for re-expanding duplicate rows.
_BLOCK_SIZE = 4096


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    seed: int = 42,
    keys: Sequence[str] = (),
    bucket_bytes: int = 32 * 2**20,
    min_buckets: int = 512,
) -> DataFrame:
    """Add ``shard`` and ``slot``, each row's position in a random order. Slots are consecutive from 0 in each shard.

    Shard row counts differ by at most one. The order depends on the seed, the bucket settings and the data, not
    on input order or partitioning, so task retries are deterministic. ``keys`` are the columns to hash, all by
    default. ``df`` is scanned several times and must not change between scans.

    Each task holds one bucket of about ``bucket_bytes`` at a time. Null keys, duplicate keys and duplicate rows are
    all preserved and distributed like any others. With fewer rows than shards, the trailing shards are empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    row_bytes = sum(
        coalesce(octet_length(column(name).cast("string")), lit(0)) + 8
        for name in df.columns
    )
    total_rows, total_bytes = df.agg(
        count("*"), coalesce(F.sum(row_bytes), lit(0))
    ).first()
    num_buckets = max(-(-total_bytes // bucket_bytes), min_buckets)
    bucketed_df = with_columns(
        _with_shuffle_keys(df, keys or df.columns, seed),
        bucket=f"pmod(ticket, {num_buckets})",
    )
    shard_offsets = np.array(
        [
            shard * (total_rows // shards) + min(shard, total_rows % shards)
            for shard in range(shards)
        ]
    )

    def shuffle_bucket(bucket_rows: pa.Table, bucket_metadata: pa.Table) -> pa.Table:
        if bucket_metadata["members"].to_pylist() != [len(bucket_rows)]:
            raise RuntimeError("the rows changed between the two passes of the shuffle")
        rng = np.random.default_rng(
            [seed % 2**64, bucket_metadata["bucket"][0].as_py()]
        )
        permutation = fisher_yates(
            pc.sort_indices(bucket_rows["ticket"]).to_pylist(), rng
        )
        positions = bucket_metadata["first_place"][0].as_py() + np.arange(
            len(bucket_rows)
        )
        shard_ids = (
            np.searchsorted(shard_offsets, positions, "right").astype(np.int32) - 1
        )
        return pa.table(
            {
                "row": bucket_rows["row"].take(permutation),
                "shard": shard_ids,
                "slot": positions - shard_offsets[shard_ids],
            }
        )

    ship_package(df.sparkSession)
    grouped_rows, grouped_offsets = (
        _group_by_bucket(side_df, num_buckets)
        for side_df in (bucketed_df, _compute_bucket_offsets(bucketed_df))
    )
    schema = project(bucketed_df, "row", shard="0", slot="0L").schema
    return unwrap_row(
        grouped_rows.cogroup(grouped_offsets).applyInArrow(shuffle_bucket, schema),
        "shard",
        "slot",
    )


def write_shards(shuffled_df: DataFrame, path: str) -> DataFrame:
    """Write shuffled rows to a new Parquet directory partitioned by shard, and read them back.

    Reading a shard's files in part-number order yields its rows in slot order.
    """
    shuffled_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return shuffled_df.sparkSession.read.schema(shuffled_df.schema).parquet(path)


def fisher_yates(items: list, rng: np.random.Generator) -> list:
    """Shuffle a list in place by swapping each element with a uniformly chosen one at the same or a later index."""
    for i, j in enumerate(rng.integers(np.arange(len(items)), len(items)).tolist()):
        items[i], items[j] = items[j], items[i]
    return items


def _with_shuffle_keys(df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Return each ``row`` with its own pseudorandom shuffle key, ``ticket``.

    Rows with equal keys would hash to the same value and skew a bucket. Instead, they are counted per distinct row,
    and each copy is rehashed from its content, salted with its copy number.
    """
    keyed_df = wrap_row(df, ticket=row_hash(*map(column, keys), seed=seed))
    duplicate_keys_df = materialize(
        keyed_df.groupBy("ticket").count().filter("count > 1").select("ticket")
    )
    if duplicate_keys_df.isEmpty():
        return keyed_df
    counts_df = aggregate_by(
        keyed_df.join(duplicate_keys_df, "ticket", "left_semi"),
        ["row"],
        copies="count(*)",
    )
    hashed_df = counts_df.withColumn(
        "content", row_hash(*(col("row")[name] for name in df.columns), seed=seed)
    )
    blocks_df = repartition_for_explode(
        with_columns(hashed_df, first=f"explode(sequence(1L, copies, {_BLOCK_SIZE}L))"),
        "content",
        "first",
    )
    exploded_df = with_columns(
        blocks_df,
        copy=f"explode(sequence(first, least(first + {_BLOCK_SIZE - 1}, copies)))",
    )
    salted_df = project(exploded_df, "row", ticket="xxhash64(content, copy)")
    return keyed_df.join(duplicate_keys_df, "ticket", "left_anti").unionByName(
        salted_df
    )


def _compute_bucket_offsets(bucketed_df: DataFrame) -> DataFrame:
    """Compute each bucket's row count (``members``) and start offset in the global permutation (``first_place``)."""
    sizes_df = with_columns(
        aggregate_by(bucketed_df, ["bucket"], members="count(*)"),
        block=f"bucket DIV {_BLOCK_SIZE}",
    )
    block_offsets_df = project(
        aggregate_by(sizes_df, ["block"], members="sum(members)"),
        "block",
        in_earlier_blocks="sum(members) OVER (ORDER BY block) - members",
    )
    offset_sql = "in_earlier_blocks + sum(members) OVER (PARTITION BY block ORDER BY bucket) - members"
    return materialize(
        project(
            sizes_df.join(block_offsets_df, "block"),
            "bucket",
            "members",
            first_place=offset_sql,
        )
    )


def _group_by_bucket(df: DataFrame, num_buckets: int) -> GroupedData:
    """Group by bucket, placing adjacent buckets in the same partition so that each task writes to few shards."""
    num_partitions = min(
        num_buckets, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned_df = with_columns(
        df, task=f"int(bucket * {num_partitions} DIV {num_buckets})"
    ).repartitionById(num_partitions, col("task"))
    return partitioned_df.groupBy("task", "bucket")
