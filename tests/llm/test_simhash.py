import re
import string

import numpy as np
import pytest
import xxhash

from tests.llm.samples import (
    assert_columns_preserved,
    create_documents_df,
    sort_rows,
    generate_text,
    get_sample_data_dir,
    table,
    with_edge_case_rows,
)
from tillworks.llm.corpus import read_table
from tillworks.llm.gray_index import GrayIndex, gray_rank
from tillworks.llm.queries import simhash_groups
from tillworks.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    near_duplicate_groups,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ONE_VALUE = np.array([2**63], np.uint64)


def reference_fingerprint(text) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(values, max_distance: int) -> dict[int, frozenset]:
    groups = {value: frozenset([value]) for value in values}
    for left in groups:
        for right in groups:
            if (left ^ right).bit_count() <= max_distance and right not in groups[left]:
                merged = groups[left] | groups[right]
                groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_result(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups([value for _, value in fingerprints], 3)
    min_doc_ids = {}
    for doc_id, value in sorted(pair for pair in fingerprints if pair[0] is not None):
        min_doc_ids.setdefault(groups[value], doc_id)
    return [
        (doc_id, value, min_doc_ids.get(groups[value]))
        for doc_id, value in fingerprints
    ]


def generate_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate fingerprints with a third in one dense cluster, some in a long chain and the rest in small clusters."""
    rng = np.random.default_rng(count)

    def flip_bits(values, num_flips):
        masks = np.uint64(1) << rng.integers(0, 64, (num_flips, len(values))).astype(
            np.uint64
        )
        return values ^ np.bitwise_xor.reduce(masks)

    centres = rng.integers(0, 2**64, count // 5, dtype=np.uint64)
    chain = np.bitwise_xor.accumulate(flip_bits(np.zeros(count // 15, np.uint64), 3))
    dense_cluster = flip_bits(np.full(count // 3, centres[0]), 3)
    return np.unique(
        np.concatenate(
            [
                centres,
                flip_bits(centres, 3),
                flip_bits(centres, 4),
                chain,
                dense_cluster,
            ]
        )
    )


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 1000, 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ (ranks >> 1)).tolist() == ranks.tolist()


def test_index_stores_each_bit_once_per_root_to_leaf_path():
    index = GrayIndex(generate_clustered_fingerprints(300))
    for position, value in enumerate(index.fingerprints.tolist()):
        path = [
            [int(node_values[position >> height]) for node_values in level]
            for height, level in enumerate(index.levels)
        ]
        assert (
            sum(mask for mask, _ in path) == 2**64 - 1
            and sum(pattern for _, pattern in path) == value
        )


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
@pytest.mark.parametrize(
    "values",
    [
        generate_clustered_fingerprints(3000),
        np.arange(700, dtype=np.uint64),
        ONE_VALUE,
        ONE_VALUE[:0],
    ],
)
def test_index_finds_exactly_the_pairs_within_hamming_distance(values, distance):
    index = GrayIndex(values)
    within_distance = (
        np.bitwise_count(index.fingerprints[:, None] ^ index.fingerprints) <= distance
    )
    actual = [
        pair
        for left, right in index.links(distance)
        for pair in np.column_stack([left, right]).tolist()
    ]
    assert sorted(actual) == np.argwhere(np.triu(within_distance, 1)).tolist()


def test_splitting_oversized_cells_preserves_connected_components(spark):
    values = generate_clustered_fingerprints(1500)
    fingerprints_df = table(
        spark,
        [(value,) for value in values.view(np.int64).tolist()],
        "fingerprint BIGINT",
    )
    components = {}
    for value, component in link_fingerprints(
        fingerprints_df, 3, cell_size=120
    ).collect():
        components.setdefault(component, set()).add(value % 2**64)
    expected = {
        group
        for group in reference_groups(values.tolist(), 3).values()
        if len(group) > 1
    }
    assert set(map(frozenset, components.values())) == expected


def test_long_text_is_hashed_without_truncation():
    text = "la " * 70_000 + generate_text(1, 500) + " lo" * 70_010
    assert fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


ORIGINAL = generate_text(1, 3000)
ROWS = [
    *with_edge_case_rows(
        [
            ORIGINAL,
            ORIGINAL.upper(),
            ORIGINAL + " more",
            generate_text(2, 3000),
            generate_text(3, 9),
        ]
    ),
    (None, "ONE"),
]


def test_edge_case_groups_match_brute_force(spark):
    actual = [
        (doc_id, value % 2**64, group_id)
        for doc_id, value, group_id in near_duplicate_groups(
            create_documents_df(spark, ROWS)
        ).collect()
    ]
    assert sort_rows(actual) == sort_rows(reference_result(ROWS))


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, ROWS))
    expected = {(group_id,) for *_, group_id in reference_result(ROWS)}
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        expected
    ) and not expected & {(1,), (2,)}
    assert_columns_preserved(deduplicated_df)


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_sample_document_groups_match_brute_force(spark):
    rows = (
        read_table(spark, get_sample_data_dir(), "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in reference_result(rows)
    ]
    assert sort_rows(
        simhash_groups(spark, get_sample_data_dir()).collect()
    ) == sort_rows(expected)
