import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from tests.llm.samples import (
    create_documents_df,
    sort_rows,
    generate_text,
    get_sample_data_dir,
    with_edge_case_rows,
)
from tillworks.llm.corpus import read_table
from tillworks.llm.queries import shuffled_shards
from tillworks.llm.sharding import fisher_yates, shuffle_into_shards, write_shards


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    sizes = [len(part) for part in np.array_split(np.arange(len(rows)), num_shards)]
    expected = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_fisher_yates_samples_permutations_uniformly():
    rng = np.random.default_rng(1)
    counts = Counter(tuple(fisher_yates([1, 2, 3, 4], rng)) for _ in range(24_000))
    assert (
        len(counts) == 24 and 880 < min(counts.values()) and max(counts.values()) < 1120
    )


def test_sharding_preserves_edge_case_rows_and_columns(spark):
    docs_df = create_documents_df(
        spark, with_edge_case_rows([generate_text(n, 20) for n in range(10)])
    ).selectExpr("*", "map(1, 2) AS tags")
    rows = shuffle_into_shards(docs_df, 40, keys=["doc_id"]).collect()
    assert_balanced_and_contiguous(rows, 40)
    assert sort_rows(row[:-2] for row in rows) == sort_rows(docs_df.collect())


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    def get_shuffled_ids(df, seed):
        shuffled = shuffle_into_shards(
            df, 7, seed, bucket_bytes=5000, min_buckets=1
        ).collect()
        assert_balanced_and_contiguous(shuffled, 7)
        return [
            row.id for row in sorted(shuffled, key=lambda row: (row.shard, row.slot))
        ]

    seed1_ids = get_shuffled_ids(spark.range(5000), 1)
    seed2_ids = get_shuffled_ids(spark.range(5000), 2)
    assert get_shuffled_ids(spark.range(5000).repartition(3), 1) == seed1_ids
    assert (
        abs(
            np.corrcoef([range(5000), seed1_ids, seed2_ids, np.roll(seed1_ids, 1)])
            - np.eye(4)
        ).max()
        < 0.06
    )


def test_duplicate_rows_are_distributed_evenly_across_shards(spark):
    rows = shuffle_into_shards(
        spark.range(30_000).selectExpr("IF(id % 3 = 0, NULL, id) AS id"), 10
    ).collect()
    duplicate_counts = Counter(row.shard for row in rows if row.id is None)
    assert duplicate_counts.total() == 10_000 and all(
        880 < duplicate_counts[shard] < 1120 for shard in range(10)
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write_shards(
        shuffle_into_shards(create_documents_df(spark, []), 4), str(tmp_path / "shards")
    ).isEmpty()


def test_shard_files_contain_sample_documents_in_slot_order(spark, tmp_path):
    rows = shuffled_shards(
        spark, get_sample_data_dir(), str(tmp_path / "shards")
    ).collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, get_sample_data_dir(), "documents").collect()
    }
    assert_balanced_and_contiguous(rows, 40)
    assert sorted(row[:3] for row in rows) == sorted(
        (n, len(text) + 16, zlib.crc32(text)) for n, text in texts.items()
    )
    for shard_dir in Path(tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(25))
