"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

import pytest

from tests.comparing import assert_same_rows, to_sorted_tuples
from tillworks.operators import intervals
from tillworks.operators.components import connected_components
from tillworks.operators.dedup import (
    ascending_sort_key,
    explode_and_sum,
    deduplicate_by_key,
)
from tillworks.operators.frames import with_columns
from tillworks.operators.joins import find_changed_rows, join_null_safe
from tillworks.operators.pairs import explode_pairs
from tillworks.operators.ranking import top_n, with_percent_rank, with_rank

START = date(2023, 1, 1)
MICROS_PER_HOUR = 3_600_000_000
START_MICROS = 1_672_531_200_000_000

# Use a narrow date range so that many dates fall into the two open-ended cells.
GRID = intervals.DayGrid(
    START + timedelta(days=10), START + timedelta(days=40), width=8
)


@pytest.fixture
def draw():
    return random.Random(3)


def day(offset: int) -> date:
    return START + timedelta(days=offset)


def test_deduplicate_by_key_sorts_nulls_last(spark):
    rows = [("k", None, "a"), ("k", 2, None), ("k", 2, "b"), (None, 1, "c")]
    df = spark.createDataFrame(rows, "k STRING, a INT, b STRING")
    assert to_sorted_tuples(
        deduplicate_by_key(df, "k", ascending_sort_key("a", "b"))
    ) == [("k", 2, "b"), (None, 1, "c")]


def test_explode_and_sum_aggregates_by_row_and_key(spark, draw):
    arrays = [
        [
            (draw.choice(["a", "b", "c", "", None]), draw.choice([1, 2, -2, None]))
            for _ in range(draw.randrange(8))
        ]
        for _ in range(200)
    ]
    amounts = defaultdict(list)
    for row_id, entries in enumerate(arrays):
        for key, amount in entries:
            amounts[row_id, key].extend([] if amount is None else [amount])
    df = spark.createDataFrame(
        [*enumerate(arrays), (-1, None)],
        "id INT, entries ARRAY<STRUCT<k: STRING, n: BIGINT>>",
    )
    assert Counter(
        to_sorted_tuples(explode_and_sum(df, "entries", "k", "n"))
    ) == Counter(
        (*group_key, sum(non_null) if non_null else None)
        for group_key, non_null in amounts.items()
    )


def test_add_validity_intervals_matches_lead_window(spark, draw):
    changes = [
        (
            draw.choice("aaab"),
            START_MICROS + draw.randrange(150) * 6 * MICROS_PER_HOUR,
            f"id{n}",
        )
        for n in range(300)
    ]
    changes_df = with_columns(
        spark.createDataFrame(changes, "k STRING, at BIGINT, id STRING"),
        at="timestamp_micros(at)",
    )
    lead_expr = "lead(at) OVER (PARTITION BY k ORDER BY at, id)"
    expected_df = with_columns(
        changes_df,
        valid_from="at",
        valid_to=f"coalesce({lead_expr}, {intervals.OPEN_END})",
        is_current=f"isnull({lead_expr})",
    )
    assert_same_rows(
        intervals.add_validity_intervals(changes_df, "k", "at", "id"), expected_df
    )


def test_resolve_overlaps_selects_highest_priority_window_per_day(spark, draw):
    windows = [
        (draw.choice("abc"), s := draw.randrange(70), s + draw.randint(-2, 12), n)
        for n in range(40)
    ]
    windows.append(("c", 60, 100_000, 99))
    df = spark.createDataFrame(
        [(k, day(s), day(e), n) for k, s, e, n in windows],
        "k STRING, s DATE, e DATE, n INT",
    )
    offsets = (
        f"datediff({bound}, DATE'{START}')" for bound in ("stretch_from", "stretch_to")
    )
    segments = to_sorted_tuples(
        intervals.resolve_overlaps(df, "k", "s", "e", "n", "n", GRID),
        "k",
        *offsets,
        "winner",
    )
    for key in "abc":
        for day_offset in (*range(-5, 90), 50_000):
            expected = min(
                (n for k, s, e, n in windows if k == key and s <= day_offset < e),
                default=None,
            )
            actual = [
                winner
                for k, s, e, winner in segments
                if k == key and s <= day_offset < e
            ]
            assert actual == [expected] or (expected is None and not actual)


@pytest.mark.parametrize("sliced", [0, 2, 100])
def test_interval_join_is_exact_for_any_number_of_split_cells(spark, draw, sliced):
    def sample_timestamp():
        return (
            START_MICROS
            + draw.randrange(70 * 24) * MICROS_PER_HOUR
            + draw.choice([0, 0, -1, 1])
        )

    ranges = [
        (
            draw.choice("aaaab"),
            s := sample_timestamp(),
            s + draw.choice([0, 1, 5, 24, 500]) * MICROS_PER_HOUR,
        )
        for _ in range(1500)
    ]
    events = [
        (draw.choice(["a", "b", "c", None]), sample_timestamp()) for _ in range(300)
    ]
    right_df = with_columns(
        spark.createDataFrame(ranges, "k STRING, s BIGINT, e BIGINT"),
        s="timestamp_micros(s)",
        e="timestamp_micros(e)",
    )
    left_df = with_columns(
        spark.createDataFrame(events, "k STRING, at BIGINT"), at="timestamp_micros(at)"
    )
    skewed_cells_df = intervals.find_skewed_cells(right_df, "k", "s", GRID)
    assert 5 <= skewed_cells_df.count() <= 100
    skewed_cells_df = skewed_cells_df.orderBy("_crowd").limit(sliced)

    joined_df = intervals.interval_join(
        left_df, right_df, "k", "at", "s", "e", GRID, crowded=skewed_cells_df
    )
    assert to_sorted_tuples(
        joined_df, "k", "unix_micros(at)", "unix_micros(s)", "unix_micros(e)"
    ) == sorted(
        (key, ts, s, e)
        for key, ts in events
        for k, s, e in ranges
        if k == key and s <= ts < e
    )


def test_percent_rank_matches_window_function(spark, draw):
    amounts = [
        None,
        Decimal(0),
        Decimal("999.99"),
        Decimal(1000),
        *(Decimal(n * 37) for n in range(-60, 90, 7)),
    ]
    df = spark.createDataFrame(
        [
            ("alone", Decimal(5)),
            *(
                (draw.choice(["a", "b", None]), draw.choice(amounts))
                for _ in range(300)
            ),
        ],
        "g STRING, amount DECIMAL(18, 2)",
    )
    expected_df = with_columns(
        df, p="percent_rank() OVER (PARTITION BY g ORDER BY amount NULLS LAST)"
    )
    assert_same_rows(with_percent_rank(df, ["g"], "amount", "p"), expected_df)


def test_rank_is_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked_df = with_rank(
        spark.range(500).selectExpr("id", "id % 7 AS score"), "score", ["id"], "place"
    )
    expected_ids = sorted(range(500), key=lambda n: (-(n % 7), n))
    assert to_sorted_tuples(ranked_df, "place", "id") == list(
        enumerate(expected_ids, 1)
    )


def test_top_n_breaks_ties_with_nulls_last(spark):
    df = spark.createDataFrame(
        [(None, "a"), (1, None), (1, "b"), (1, "B"), (2, "z")], "n INT, name STRING"
    )
    assert [row.name for row in top_n(df, 4, by="n", ties=["name"]).collect()] == [
        "z",
        "B",
        "b",
        None,
    ]


@pytest.mark.parametrize("tile", [1, 4, 128])
def test_explode_pairs_returns_all_pairs_for_any_tile_size(spark, draw, tile):
    arrays = [
        sorted(draw.sample(range(100), size)) for size in (0, 1, 2, 4, 5, 8, 9, 40)
    ]
    df = spark.createDataFrame(list(enumerate(arrays)), "id INT, members ARRAY<INT>")
    assert to_sorted_tuples(explode_pairs(df, "members", tile)) == [
        (row_id, *pair)
        for row_id, members in enumerate(arrays)
        for pair in combinations(members, 2)
    ]


def test_connected_components_handles_long_chains_stars_and_cycles(spark, draw):
    nodes = [f"n{number:03}" for number in draw.sample(range(400), 400)]
    chain = nodes[:250]
    star = nodes[250:380]
    cycle = nodes[380:398]
    pair = nodes[398:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [tuple(pair), tuple(reversed(pair))]
    components_df = connected_components(
        spark.createDataFrame(edges, "a STRING, b STRING"), "a", "b"
    )
    assert to_sorted_tuples(components_df) == sorted(
        (node, min(group)) for group in (chain, star, cycle, pair) for node in group
    )


def test_join_keys_use_null_safe_equality(spark):
    old_df = spark.createDataFrame(
        [(None, 1), ("", 1), ("same", None), ("gone", 3)], "k STRING, v INT"
    )
    new_df = spark.createDataFrame(
        [(None, 2), ("", 1), ("same", None), ("added", None)], "k STRING, v INT"
    )
    assert to_sorted_tuples(
        join_null_safe(old_df, new_df.select("k"), ["k"], "anti")
    ) == [("gone", 3)]
    assert to_sorted_tuples(
        find_changed_rows(old_df, new_df, ["k"], ["v"]),
        "k",
        "old IS NULL",
        "new IS NULL",
    ) == [
        ("added", True, False),
        ("gone", False, True),
        (None, False, False),
    ]
