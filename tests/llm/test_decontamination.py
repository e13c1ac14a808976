import hashlib
import re
import string
from collections import defaultdict

import pytest

from tests.llm.samples import (
    assert_columns_preserved,
    create_documents_df,
    sort_rows,
    generate_text,
    get_sample_data_dir,
    table,
    with_edge_case_rows,
)
from tillworks.llm import bloom
from tillworks.llm.corpus import read_table
from tillworks.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tillworks.llm.queries import benchmark_overlap

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ITEM_WORDS = generate_text(1, 40).split()
ITEMS = [
    (2, " ".join(ITEM_WORDS)),
    (2, " ".join(ITEM_WORDS)),
    (10, " ".join(ITEM_WORDS[5:20])),
    (11, "Two, words!"),
    (12, "straße"),
    (13, "la " * 12),
    (14, "five words make this item"),
    (None, "an item without any id"),
    (15, None),
    (16, "?!"),
]
ROWS = with_edge_case_rows(
    [
        " ".join(ITEM_WORDS),
        f"{generate_text(2, 50)} {', '.join(ITEM_WORDS[3:13]).upper()}\n{generate_text(3, 50)} {' '.join(ITEM_WORDS[25:])}",
        " ".join([*ITEM_WORDS[:9], "changed", *ITEM_WORDS[10:19]]),
        " ".join(reversed(ITEM_WORDS)),
        " ".join(ITEM_WORDS[:10] + ITEM_WORDS[30:]),
        "five words make",
        "this item",
        f"{generate_text(4, 40_000)} five words make this item",
        "it is an item without any id",
        "network wordsmith",
    ]
)


def reference_words(text) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def reference_matches(rows, items) -> list[tuple]:
    """Return (doc ID, word count, matched word positions, item IDs) per document by brute-force window matching."""
    item_ids_by_window = defaultdict(set)
    for item_id, words in ((item_id, reference_words(text)) for item_id, text in items):
        for i in range(max(len(words) - 9, bool(words))):
            item_ids_by_window[tuple(words[i : i + 10])].add(item_id)
    widths = set(map(len, item_ids_by_window))
    results = []
    for doc_id, words in ((doc_id, reference_words(text)) for doc_id, text in rows):
        hits = [
            (i, n)
            for n in widths
            for i in range(len(words) - n + 1)
            if tuple(words[i : i + n]) in item_ids_by_window
        ]
        hit_positions = {pos for i, n in hits for pos in range(i, i + n)}
        item_ids = {
            item
            for i, n in hits
            for item in item_ids_by_window[tuple(words[i : i + n])]
        } - {None}
        results.append((doc_id, len(words), sorted(hit_positions), sorted(item_ids)))
    return results


def create_benchmark_df(spark, items):
    return table(spark, items, "item_id BIGINT, text STRING")


@pytest.mark.parametrize("filter_cells", [bloom.MAX_CELLS, 1])
def test_matches_brute_force_even_with_saturated_bloom_filter(
    spark, monkeypatch, filter_cells
):
    monkeypatch.setattr(bloom, "MAX_CELLS", filter_cells)
    results = find_contamination(
        create_documents_df(spark, ROWS), create_benchmark_df(spark, ITEMS)
    ).collect()
    hits_per_doc = [
        [pos for span in row.spans for pos in range(*span)] for row in results
    ]
    assert [(row.n_hit, row.contaminated) for row in results] == [
        (len(hits), bool(hits)) for hits in hits_per_doc
    ]
    actual = [
        (row.doc_id, row.n_words, hits, row.item_ids)
        for row, hits in zip(results, hits_per_doc)
    ]
    assert sort_rows(actual) == sort_rows(reference_matches(ROWS, ITEMS))


def test_lower_containment_threshold_finds_passages_with_replaced_words(spark):
    words = [f"w{n}" for n in range(21)]

    def replace_words_at(*positions):
        return " ".join(
            [
                "before",
                *("other" if n in positions else word for n, word in enumerate(words)),
                "after",
            ]
        )

    # A match requires 16 of the 20 shingles. The first and last words each appear in one shingle, all others in two.
    texts = [replace_words_at(i, (i + 7) % 21) for i in range(21)] + [
        replace_words_at(3, 9, 20),
        " ".join(words[1:]),
    ]
    config = MatchConfig(window_words=100, shingle_words=2, min_containment=0.8)
    docs = create_documents_df(spark, list(enumerate(texts)))
    result_df = find_contamination(
        docs, create_benchmark_df(spark, [(1, " ".join(words))]), config
    )
    assert [row.spans for row in sorted(result_df.collect())] == [[(1, 22)]] * 21 + [
        [],
        [],
    ]


def test_drop_contaminated_keeps_only_clean_rows(spark):
    result_df = drop_contaminated(
        create_documents_df(spark, ROWS), create_benchmark_df(spark, ITEMS)
    )
    expected_ids = [
        (doc_id,) for doc_id, _, hits, _ in reference_matches(ROWS, ITEMS) if not hits
    ]
    assert sort_rows(result_df.select("doc_id").collect()) == sort_rows(expected_ids)
    assert_columns_preserved(result_df)


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        create_documents_df(spark, [(1, "some words")]), create_benchmark_df(spark, [])
    )
    assert result_df.collect() == [(1, 2, [], 0, [], False)]


def test_matches_brute_force_on_sample_documents(spark):
    rows = (
        read_table(spark, get_sample_data_dir(), "documents")
        .select("doc_id", "text")
        .collect()
    )
    items = read_table(spark, get_sample_data_dir(), "benchmark").collect()
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, n_words, hits, ids in reference_matches(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert sort_rows(
        benchmark_overlap(spark, get_sample_data_dir()).collect()
    ) == sort_rows(expected)
