import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests import feeds
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.feeds import item_log_row, purchase
from tests.stopping import stopped_before_commit_of
from tillworks.plans.lineage import Shop
from tillworks.sources.warehouse import BUCKETS_OPTION
from tillworks.streaming import items, monitors, purchases, queries
from tillworks.streaming.runner import STATE_OPTIONS


def write_and_process_batch(job, input_dir, rows) -> None:
    """Write the rows to one Parquet file in the input directory and process all available input."""
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        feeds.to_arrow_table(job.feed, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
    job.start(str(input_dir)).awaitTermination()


def stored(job):
    return job.table.present(job.warehouse.read(job.table))


@pytest.mark.parametrize(
    ("create", "statement"),
    [
        (purchases.line_facts, "fact_purchase_line_items"),
        (purchases.customer_totals, "stream_customer_totals"),
        (purchases.customer_months, "mart_customer_monthly_summary"),
        (purchases.product_performance, "mart_category_product_performance"),
        (items.item_history, "dim_items"),
        (monitors.feed_quality, "stream_feed_quality"),
    ],
)
def test_stream_matches_batch_after_out_of_order_rows_and_crash(
    spark, awkward_data, tmp_path, create, statement
):
    job = create(Shop.writing(spark, awkward_data.path, str(tmp_path / "warehouse")))
    input_dir = tmp_path / "inbox"
    rows = feeds.generate_edge_case_feeds()[job.feed.name]
    random.Random(5).shuffle(rows)

    write_and_process_batch(job, input_dir, rows[::2])
    with stopped_before_commit_of(job.table.name):
        write_and_process_batch(job, input_dir, rows[1::2])
    job.start(str(input_dir)).awaitTermination()
    assert_same_rows(stored(job), awkward_data.expected(statement))


@pytest.mark.parametrize(
    "query", [queries.stream_customer_totals, queries.stream_product_performance]
)
@pytest.mark.parametrize("dataset", ["awkward_data", "no_data"])
def test_backfill_matches_reference_sql(spark, request, dataset, query):
    data = request.getfixturevalue(dataset)
    assert_same_rows(query(spark, data.path), data.expected(query.__name__))


def test_interrupted_or_repeated_backfill_is_idempotent(spark, awkward_data, tmp_path):
    with stopped_before_commit_of(monitors.FEED_QUALITY.name):
        queries.stream_feed_quality(spark, awkward_data.path, str(tmp_path))
    for _ in range(2):
        daily_df = queries.stream_feed_quality(spark, awkward_data.path, str(tmp_path))
        assert_same_rows(daily_df, awkward_data.expected("stream_feed_quality"))


def test_backfill_picks_up_appended_rows(spark, tmp_path):
    rows = [purchase("a"), purchase("b", landed=datetime(2023, 6, 3))]
    initial_dir = feeds.write(tmp_path / "before", purchase_logs=rows)
    queries.stream_feed_quality(spark, initial_dir, str(tmp_path / "warehouse"))
    updated_dir = feeds.write(
        tmp_path / "after",
        purchase_logs=[*rows, rows[0], purchase("c", landed=datetime(2023, 6, 9))],
    )
    daily_df = queries.stream_feed_quality(
        spark, updated_dir, str(tmp_path / "warehouse")
    )
    assert to_sorted_tuples(daily_df, "day(landed_date)", "row_count") == [
        (1, 2),
        (3, 1),
        (9, 1),
    ]


def test_rocksdb_state_excludes_baskets_and_correction_rewrites_one_bucket(
    spark, tmp_path, configure
):
    configure({BUCKETS_OPTION: "8"})
    data_dir = feeds.write(tmp_path / "feeds", item_logs=[item_log_row("1")])
    job = purchases.line_facts(
        Shop.writing(spark, data_dir, str(tmp_path / "warehouse"))
    )
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    pq.write_table(
        feeds.to_arrow_table(
            job.feed, [purchase(f"p{n}", customer=f"c{n}") for n in range(99)]
        ),
        input_dir / "a",
    )
    job.start(str(input_dir), state_partitions=3).awaitTermination()
    files_before = set(stored(job).inputFiles())

    checkpoint = tmp_path / "warehouse" / job.table.folder / "checkpoint"
    assert len(list(checkpoint.glob("state/0/*/1.changelog"))) == 3
    assert "RocksDBStateStoreProvider" in (checkpoint / "offsets/0").read_text()
    assert not any(
        b"basket" in file.read_bytes()
        for file in checkpoint.glob("state/0/0/_metadata/schema")
    )
    assert all(spark.conf.get(option, None) is None for option in STATE_OPTIONS)

    write_and_process_batch(
        job,
        input_dir,
        [
            purchase(
                "p1", basket=[("tea", 2)], customer="c1", landed=datetime(2023, 9, 1)
            )
        ],
    )
    assert to_sorted_tuples(stored(job), "sum(item_count)") == [(100,)]
    assert (
        len(files_before) == 8
        and len(files_before - set(stored(job).inputFiles())) == 1
    )


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path):
    job = monitors.feed_quality(Shop.writing(spark, None, str(tmp_path / "warehouse")))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for key in "abc":
        pq.write_table(
            feeds.to_arrow_table(job.feed, [purchase(key)]),
            input_dir / f"{key}.parquet",
        )
    job.start(str(input_dir), batch_bytes=1).awaitTermination()
    assert job.warehouse.head(job.table).version == 3
    assert to_sorted_tuples(stored(job), "row_count") == [(3,)]


def test_correction_rewrites_only_affected_months(spark, tmp_path):
    data_dir = feeds.write(tmp_path / "feeds", item_logs=[item_log_row("1")])
    job = purchases.customer_months(
        Shop.writing(spark, data_dir, str(tmp_path / "warehouse"))
    )
    input_dir = tmp_path / "in"
    columns = ("customer_key", "month", "cohort_month", "total_purchases_till_date")

    orders = {"p": ("cy", "02"), "q": ("ada", "03"), "r": ("ada", "06")}
    write_and_process_batch(
        job,
        input_dir,
        [
            purchase(key, f"2023-{m}-01 10:00:00 Z", customer=c)
            for key, (c, m) in orders.items()
        ],
    )
    assert to_sorted_tuples(stored(job), *columns) == [
        ("ada", 3, 3, 1),
        ("ada", 6, 3, 2),
        ("cy", 2, 2, 1),
    ]
    february_folders = job.warehouse.head(job.table).folders_of(["2023-02-01"])

    write_and_process_batch(
        job,
        input_dir,
        [
            purchase(
                "q", "2023-04-01 10:00:00 Z", customer="bo", landed=datetime(2023, 9, 1)
            )
        ],
    )
    assert to_sorted_tuples(stored(job), *columns) == [
        ("ada", 6, 6, 1),
        ("bo", 4, 4, 1),
        ("cy", 2, 2, 1),
    ]
    assert job.warehouse.head(job.table).folders_of(["2023-02-01"]) == february_folders


@pytest.mark.parametrize(
    ("create", "count"),
    [
        (purchases.customer_totals, "purchases"),
        (purchases.customer_months, "purchases_this_month"),
    ],
)
def test_reassigned_purchase_rewrites_only_old_and_new_customer_buckets(
    spark, tmp_path, configure, create, count
):
    configure({BUCKETS_OPTION: "8"})
    data_dir = feeds.write(tmp_path / "feeds", item_logs=[item_log_row("1")])
    job = create(Shop.writing(spark, data_dir, str(tmp_path / "warehouse")))
    input_dir = tmp_path / "in"
    write_and_process_batch(
        job, input_dir, [purchase(f"p{n}", customer=f"c{n}") for n in range(40)]
    )
    files_before = set(stored(job).inputFiles())

    with stopped_before_commit_of(job.table.name):
        write_and_process_batch(
            job, input_dir, [purchase("p1", customer="c2", landed=datetime(2023, 9, 1))]
        )
    job.start(str(input_dir)).awaitTermination()
    expected = {f"c{n}": 1 for n in range(40) if n != 1} | {"c2": 2}
    assert to_sorted_tuples(stored(job), "customer_key", count) == sorted(
        expected.items()
    )
    assert (
        len(files_before) == 8
        and len(files_before - set(stored(job).inputFiles())) == 2
    )


def test_hourly_window_is_emitted_once_and_ignores_late_data(spark, tmp_path):
    job = monitors.hourly_orders(Shop.writing(spark, None, str(tmp_path / "warehouse")))
    input_dir = tmp_path / "inbox"
    order = purchase("a", "2023-05-01 10:00:00 Z")
    write_and_process_batch(
        job,
        input_dir,
        [
            order,
            order,
            purchase("unreadable", "soon"),
            purchase("b", "2023-05-02 10:30:00 Z"),
        ],
    )
    assert stored(job).isEmpty()
    write_and_process_batch(
        job,
        input_dir,
        [
            purchase("just in time", "2023-05-01 10:30:01 Z"),
            purchase("c", "2023-05-02 11:00:01 Z"),
        ],
    )
    write_and_process_batch(
        job, input_dir, [purchase("too late", "2023-05-01 10:45:00 Z")]
    )
    assert to_sorted_tuples(stored(job)) == [(datetime(2023, 5, 1, 10), 2)]


def test_hourly_counts_are_between_on_time_and_total_order_counts(spark, shop_data):
    bounds = shop_data.database.sql("""
        WITH timed AS (
            SELECT purchase_key, try_cast(regexp_extract(time_order_received_utc, '(.*) Z', 1) AS TIMESTAMP) AS ordered,
                ordered > max(ordered) OVER (ORDER BY landed_at) - INTERVAL 24 HOUR AS punctual,
                date_trunc('hour', ordered) < max(ordered) OVER () - INTERVAL 25 HOUR AS closed
            FROM purchase_logs
        )
        SELECT date_trunc('hour', ordered), count(DISTINCT (purchase_key, ordered)) FILTER (punctual AND closed),
            count(DISTINCT (purchase_key, ordered))
        FROM timed WHERE ordered IS NOT NULL GROUP BY ALL
    """).fetchall()
    hourly_rows = to_sorted_tuples(queries.stream_hourly_orders(spark, shop_data.path))
    counts = dict(hourly_rows)
    assert len(counts) == len(hourly_rows) and set(counts) <= {
        hour for hour, _, _ in bounds
    }
    assert all(
        min_count <= counts.get(hour, 0) <= max_count
        for hour, min_count, max_count in bounds
    )
