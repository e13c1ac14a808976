from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.comparing import to_sorted_tuples
from tillworks.sources import scratch
from tillworks.sources.warehouse import (
    BUCKETS_OPTION,
    PERIOD_OPTION,
    Table,
    Warehouse,
    get_partition_period,
)

EVENTS = Table(
    "events",
    "facts",
    ["k", "day", "v"],
    key=["k"],
    dated_by="day",
    sorted_by=["k"],
    filtered_by=["v"],
)
JANUARY, FEBRUARY, MARCH = (date(2023, month, 15) for month in (1, 2, 3))
STORED_ROWS = [
    ("a", JANUARY, 1),
    ("b", JANUARY, 2),
    ("c", FEBRUARY, 3),
    (None, None, 4),
]


@pytest.fixture
def events(spark):
    return lambda *rows: spark.createDataFrame(rows, "k STRING, day DATE, v INT")


@pytest.fixture
def warehouse(spark, tmp_path, events):
    warehouse = Warehouse(spark, str(tmp_path / "a shop's 100% data"))
    warehouse.replace(EVENTS, events(*STORED_ROWS))
    return warehouse


def content(warehouse):
    return to_sorted_tuples(warehouse.read(EVENTS).drop("load_time"))


def test_rows_have_load_time_and_reads_are_snapshot_isolated(warehouse, events):
    snapshot_df = warehouse.read(EVENTS)
    warehouse.replace(EVENTS, events())
    assert content(warehouse) == []
    assert (
        to_sorted_tuples(snapshot_df.filter("load_time IS NOT NULL"), *EVENTS.columns)
        == STORED_ROWS
    )


def test_upsert_matches_null_keys_moves_rows_and_preserves_other_partitions(
    warehouse, events
):
    february_folders = warehouse.head(EVENTS).folders_of(["2023-02-01"])
    for _ in range(2):
        warehouse.upsert(
            EVENTS, events(("a", MARCH, None), (None, None, 40), ("d", MARCH, 5))
        )
        assert content(warehouse) == [
            ("a", MARCH, None),
            *STORED_ROWS[1:3],
            ("d", MARCH, 5),
            (None, None, 40),
        ]
    assert warehouse.head(EVENTS).folders_of(["2023-02-01"]) == february_folders


def test_upsert_adds_new_keys_and_columns_without_rewriting_files(warehouse, events):
    warehouse.upsert(
        EVENTS, events(("d", JANUARY, 5)).selectExpr("k", "day", "'new' AS note")
    )
    assert warehouse.superseded() == []
    assert content(warehouse)[2:4] == [
        ("c", FEBRUARY, 3, None),
        ("d", JANUARY, None, "new"),
    ]


def test_exchange_deletes_keys_without_replacement_rows(warehouse, events):
    warehouse.exchange(
        EVENTS, events(*STORED_ROWS[:2]).select("k"), events(("b", MARCH, 9))
    )
    assert content(warehouse) == [("b", MARCH, 9), *STORED_ROWS[2:]]
    assert [path.rpartition("=")[2] for path in warehouse.superseded()] == [
        "2023-01-01"
    ]


def test_replace_overwrites_only_selected_months(warehouse, events):
    warehouse.replace(EVENTS, events(("z", JANUARY, 0)), months=["2023-01-01", None])
    assert content(warehouse) == [STORED_ROWS[2], ("z", JANUARY, 0)]


@pytest.mark.parametrize("write", [Warehouse.replace, Warehouse.upsert])
def test_failed_write_leaves_table_unchanged(warehouse, events, write):
    failing_df = events(("a", JANUARY, 7), ("x", MARCH, 0)).selectExpr(
        "k", "day", "IF(v = 0, raise_error('no'), v) AS v"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        write(warehouse, EVENTS, failing_df)
    assert content(warehouse) == STORED_ROWS


def test_concurrent_write_from_stale_snapshot_fails(warehouse, events, monkeypatch):
    stale_snapshot = warehouse.head(EVENTS)
    warehouse.replace(EVENTS, events(STORED_ROWS[0]))
    with monkeypatch.context() as patch, pytest.raises(FileExistsError):
        patch.setattr(warehouse, "head", lambda table: stale_snapshot)
        warehouse.upsert(EVENTS, events(("late", MARCH, 0)))
    assert content(warehouse) == STORED_ROWS[:1]


def test_date_range_read_prunes_partitions(warehouse):
    result_df = warehouse.read_between(EVENTS, date(2023, 2, 10), date(2023, 6, 1))
    assert to_sorted_tuples(result_df, "k") == [("c",)]
    assert len(result_df.inputFiles()) == 1


def test_daily_partitions_narrow_upserts_and_reads_and_coexist_with_monthly(
    spark, warehouse, events, configure
):
    configure({PERIOD_OPTION: "day"})
    daily_warehouse = Warehouse(spark, warehouse.root.location)
    daily_warehouse.upsert(
        EVENTS,
        events(*((f"day{day}", date(2023, 2, day), day) for day in (10, 15, 20))),
    )
    old_snapshot = daily_warehouse.head(EVENTS)
    daily_warehouse.upsert(EVENTS, events(("day20", date(2023, 2, 20), 0)))
    assert [
        get_partition_period(folder)
        for folder in old_snapshot.folders_but(daily_warehouse.head(EVENTS).folders)
    ] == ["2023-02-20"]
    assert daily_warehouse.read(EVENTS, ["2023-02-01"]).count() == 4
    result_df = daily_warehouse.read_between(EVENTS, FEBRUARY, FEBRUARY)
    assert (
        to_sorted_tuples(result_df, "k") == [("c",), ("day15",)]
        and len(result_df.inputFiles()) == 2
    )


def test_upsert_inserts_new_keys_without_scanning_existing_data(
    warehouse, events, monkeypatch
):
    warehouse.upsert(EVENTS, events(("d", JANUARY, 5)))
    existing_folders = warehouse.head(EVENTS).folders
    scanned_folders = []
    original_scan = warehouse._scan
    monkeypatch.setattr(
        warehouse,
        "_scan",
        lambda *args: scanned_folders.extend(args[-1]) or original_scan(*args),
    )
    warehouse.upsert(EVENTS, events(("e", JANUARY, 6)))
    assert scanned_folders and not set(scanned_folders) & set(existing_folders)


def test_lookup_lists_only_matching_bucket_of_each_write(
    spark, tmp_path, events, configure
):
    table = replace(EVENTS, bucketed_by="k")
    for num_buckets in (8, 5):
        configure({BUCKETS_OPTION: str(num_buckets)})
        warehouse = Warehouse(spark, str(tmp_path))
        warehouse.append(
            table,
            events(
                *((f"kéy{n}", JANUARY, num_buckets) for n in range(200)),
                (None, JANUARY, 0),
            ),
        )
    result_df = warehouse.lookup(table, "k", "kéy7")
    assert to_sorted_tuples(result_df, "v") == [(5,), (8,)]
    assert (len(result_df.inputFiles()), len(warehouse.head(table).folders)) == (2, 13)


def test_uncommitted_write_is_not_listed_as_superseded(warehouse, events, monkeypatch):
    listings = []
    monkeypatch.setattr(
        warehouse, "_commit", lambda *args: listings.append(warehouse.superseded())
    )
    warehouse.upsert(EVENTS, events(("a", MARCH, 9)))
    assert listings == [[]]


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="facts.events"):
        Warehouse(spark, str(tmp_path)).read(EVENTS)


def test_scratch_folder_is_created_under_shared_root_and_cleaned_up(spark):
    with scratch.create_scratch_folder(spark) as folder:
        assert scratch.materialize(spark.range(5), folder).count() == 5
        path = Path(urlparse(folder.location).path)
        assert path.parent == Path(urlparse(scratch.get_scratch_root(spark)).path)
    assert not path.exists() and path.parent.exists()


def test_scratch_scope_deletes_its_materialized_files_on_exit(spark):
    with scratch.scratch_scope(spark):
        scoped_files = scratch.materialize(spark.range(5)).inputFiles()
    unscoped_files = scratch.materialize(spark.range(5)).inputFiles()
    assert [
        Path(urlparse(files[0]).path).exists()
        for files in (scoped_files, unscoped_files)
    ] == [False, True]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_bucket_pruning_handles_mixed_bucket_counts(spark, tmp_path, events, configure):
    bucketed_table = replace(EVENTS, bucketed_by="k")
    root = str(tmp_path)
    Warehouse(spark, root).replace(EVENTS, events(("a", JANUARY, 0), ("b", JANUARY, 0)))
    for num_buckets in (4, 8):
        configure({BUCKETS_OPTION: str(num_buckets)})
        warehouse = Warehouse(spark, root)
        warehouse.append(
            bucketed_table,
            events(
                *((key, JANUARY, num_buckets) for key in [*"abcdefghijklmnop", None])
            ),
        )

    keys_df = events(("a", None, 0), (None, None, 0)).select("k")
    matched_df = warehouse.read_matching(bucketed_table, keys_df)
    assert set(to_sorted_tuples(matched_df, "k", "v")) == {
        ("a", 0),
        ("a", 4),
        ("a", 8),
        (None, 4),
        (None, 8),
    }
    assert (
        len(matched_df.inputFiles()) == 5
        and len(warehouse.read(bucketed_table).inputFiles()) == 13
    )

    warehouse.exchange(bucketed_table, keys_df, events(("a", MARCH, 9)))
    warehouse.upsert(bucketed_table, events(("b", MARCH, 9)))
    df = warehouse.read(bucketed_table)
    assert (
        to_sorted_tuples(df.filter("k IS NULL OR k < 'c'"), "k", "v")
        == [("a", 9), ("b", 9)]
        and df.count() == 30
    )
