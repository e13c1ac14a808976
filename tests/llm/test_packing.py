import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    generate_text,
    get_sample_data_dir,
    table,
    with_edge_case_rows,
)
from tillworks.llm.corpus import default_tokenizer, read_table
from tillworks.llm.packing import assemble_sequences, pack_pieces
from tillworks.llm.packing_plan import (
    enumerate_exact_fits,
    plan_sequences,
    solve_repeats,
)
from tillworks.llm.queries import packed_sequences
from tillworks.llm.tokens import Encoder, tokenize_and_chunk

TOKENIZER = Tokenizer.from_file(default_tokenizer())
ENCODER = Encoder(TOKENIZER)


def encode_token_ids(text, tokenizer=TOKENIZER, ending=(2,)) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *ending], "<u4"
    ).tobytes()


def assert_packed(placements: list[tuple], window: int) -> float:
    """Assert (sequence, offset, length) placements are contiguous and fit the window; return the padding ratio."""
    sequences = defaultdict(list)
    for sequence, offset, length in placements:
        sequences[sequence].append((offset, length))
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= window
        )
    return 1 - sum(length for *_, length in placements) / max(
        window * len(sequences), 1
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("aJeS'. ,\n\t\x1c\x85 é̌Σ日1<|")
        | st.sampled_from(EDGE_CASE_TEXTS[1:-1]),
        min_size=1,
    )
)
def test_word_cache_preserves_token_ids(texts):
    assert ENCODER.encode(pa.array(texts)).to_pylist() == [
        encode_token_ids(text, ending=()) for text in texts
    ]


@pytest.mark.parametrize("added", [[], ["Acme.Inc"], ["new york"]])
def test_encoder_matches_tokenizer_on_added_tokens(added):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.add_special_tokens(added)
    texts = [
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "A<|StartOfText|>'s end.",
        "Acme.Inc acme.inc",
        "in new york, New York",
    ]
    assert Encoder(tokenizer).encode(pa.array(texts)).to_pylist() == [
        encode_token_ids(text, tokenizer, ()) for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    encoded = Encoder(tokenizer).encode(pa.array(EDGE_CASE_TEXTS[1:]))
    assert encoded.to_pylist() == [
        encode_token_ids(text, tokenizer, ()) for text in EDGE_CASE_TEXTS[1:]
    ]


def test_enumerates_each_exact_fit_once():
    expected = [
        sizes[::-1]
        for sizes in combinations_with_replacement(range(21), 3)
        if sum(sizes) == 20
    ]
    assert sorted(map(tuple, enumerate_exact_fits(20, 3).tolist())) == sorted(expected)


@pytest.mark.parametrize("seed", range(5))
def test_solve_repeats_satisfies_least_squares_optimality_conditions(seed):
    combinations = enumerate_exact_fits(40, 3)
    counts = np.random.default_rng(seed).integers(0, 1000, 41)
    repeats = solve_repeats(combinations, counts)
    packing_matrix = np.array(
        [np.bincount(sizes, minlength=41) for sizes in combinations]
    )
    gradient = packing_matrix @ (np.arange(41) * (counts - repeats @ packing_matrix))
    assert repeats.min() >= 0 and np.count_nonzero(repeats) <= 40
    assert gradient.max() < 1e-2 and abs(gradient[repeats > 0]).max() < 1e-2


def get_planned_placements(histogram: dict, window: int, classes: int) -> list[tuple]:
    runs = plan_sequences(histogram, window, classes, 3)
    ranks = sorted(
        (run.length, run.first_rank + k) for run in runs for k in range(run.pieces)
    )
    assert ranks == sorted(
        (length, rank) for length, count in histogram.items() for rank in range(count)
    )
    return [
        (
            run.first_sequence + k // run.per_sequence,
            run.first_offset + k % run.per_sequence * run.length,
            run.length,
        )
        for run in runs
        for k in range(run.pieces)
    ]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 50), st.integers(1, 200)),
    st.sampled_from([1, 7, 50]),
)
def test_each_piece_is_placed_exactly_once(histogram, classes):
    assert_packed(get_planned_placements(histogram, 50, classes), 50)


def test_least_squares_finds_optimal_packing_missed_by_best_fit():
    assert (
        assert_packed(
            get_planned_placements({44: 600, 36: 600, 20: 600}, 100, classes=100), 100
        )
        == 0
    )
    assert (
        assert_packed(
            get_planned_placements({44: 600, 36: 600, 20: 600}, 100, classes=1), 100
        )
        > 0.05
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rows = with_edge_case_rows(
        [generate_text(n, 3 * n) for n in range(40)]
        + ["same text"] * 60
        + [generate_text(0, 30_000)]
    )
    packed_df = pack_pieces(
        tokenize_and_chunk(
            create_documents_df(spark, rows), default_tokenizer(), 2, 128
        ),
        128,
    ).cache()
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 128, pad_id=7).collect()
    }

    assert_packed(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 128
    )
    actual = [
        (
            p.doc_id,
            p.start,
            sequences[p.sequence_id].ids[4 * p.offset :][: 4 * p.length],
        )
        for p in pieces
    ]
    encoded_docs = [(doc_id, encode_token_ids(text)) for doc_id, text in rows]
    expected = [
        (doc_id, i // 4, ids[i : i + 512])
        for doc_id, ids in encoded_docs
        for i in range(0, len(ids), 512)
    ]
    assert Counter(actual) == Counter(expected)
    for sequence in sequences.values():
        num_tokens = sum(sequence.lengths)
        assert np.frombuffer(sequence.ids, "<u4")[num_tokens:].tolist() == [7] * (
            128 - num_tokens
        )


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS lane", "IF(id % 3 = 0, 20, id % 64 + 1) AS length", "-1 AS offset"
    )
    baseline, repartitioned = (
        sort_rows(pack_pieces(df, 64).collect())
        for df in (pieces_df, pieces_df.repartition(3))
    )
    assert baseline == repartitioned and sorted(lane for lane, *_ in baseline) == list(
        range(3000)
    )
    assert_packed(
        [(sequence, offset, length) for _, length, offset, sequence in baseline], 64
    )


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(table(spark, [(None,), (0,), (9,), (8,)], "length INT"), 8)


def test_sample_documents_are_packed_with_little_padding(spark):
    pieces = packed_sequences(spark, get_sample_data_dir()).collect()
    token_ids = {
        row.doc_id: encode_token_ids(row.text)
        for row in read_table(spark, get_sample_data_dir(), "documents").collect()
    }
    assert (
        assert_packed(
            [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 4096
        )
        < 0.01
    )
    assert 4 * sum(piece.length for piece in pieces) == sum(
        map(len, token_ids.values())
    )
    for piece in pieces:
        assert 4 * piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][4 * piece.start :][: 4 * piece.length]
        )
