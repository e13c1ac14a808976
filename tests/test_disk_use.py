"""Test the shuffle volume, output size and disk usage of jobs on large tables. All keys and rows are synthetic."""

import math
import random
import time
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import pytest

from tests import feeds
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.scanning import count_scanned_rows
from tillworks.mining import affinity, recommendations, votes
from tillworks.models import facts, pricing, staging
from tillworks.models import queries as models
from tillworks.models import tables as t
from tillworks.operators import ids, joins, sieve
from tillworks.plans import corrections
from tillworks.plans import queries as plans
from tillworks.plans.build import build_tables
from tillworks.plans.lineage import Shop
from tillworks.sources import csv_files, scratch, sizes
from tillworks.sources.feeds import ITEM_LOGS, PURCHASE_LOGS, read_feed
from tillworks.sources.warehouse import Table, Warehouse
from tillworks.streaming import purchases
from tillworks.streaming.queries import stream_product_performance

ROWS = 20_000
NOTE_BYTES = 128
NOTES = Table("notes", "facts", ["k", "day", "note"], key=["k"])


@pytest.fixture(scope="module")
def notes(spark):
    day_expr = "date_add(DATE'2023-01-01', int(id % 59)) AS day"
    df = spark.range(ROWS, numPartitions=2).selectExpr(
        "nullif(id, 0) AS k", day_expr, "sha2(string(id), 512) AS note"
    )
    return scratch.materialize(df)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sizes, "LARGE_INPUT_BYTES", 0)


@contextmanager
def shuffling_under(spark, limit: int):
    """Assert that the enclosed jobs write fewer than `limit` shuffle bytes."""
    context, tag = spark._jsc.sc(), uuid4().hex
    context.addJobTag(tag)
    try:
        yield
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context.statusStore()
    job_ids = list(tracker.getJobIdsForTag(tag))
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).get().stageIds()
    }
    # Long-running sessions evict skipped stages immediately. Every stage that ran must still be in the status store.
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id).isDefined()
    ]
    num_completed = sum(stage.status().toString() == "COMPLETE" for stage in stages)
    assert num_completed >= sum(
        store.job(job_id).numCompletedStages() for job_id in job_ids
    )
    assert stages and sum(stage.shuffleWriteBytes() for stage in stages) < limit


def test_shuffle_files_are_cleaned_up_after_write(spark):
    local_dirs = [
        Path(local_dir.getPath())
        for local_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    scratch.materialize(spark.range(1000).repartition(4))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - existing_files


def test_recommendation_scores_are_not_shuffled(spark):
    bulk_df = spark.range(200).selectExpr(
        "'bulk' AS purchase_key", "'trader' AS customer_key", "string(id) AS item_key"
    )
    single_item_df = spark.range(ROWS).selectExpr(
        "string(id)", "string(id)", "string(id % 200)"
    )
    lines_df = bulk_df.union(single_item_df).selectExpr(
        "*", "DATE'2023-01-01' AS order_date"
    )
    with shuffling_under(spark, 3 * 199 * ROWS):
        recommendations_df = recommendations.recommend(lines_df, date(2023, 12, 1))
        assert to_sorted_tuples(recommendations_df, "count_if(score > 0)") == [
            (5 * ROWS,)
        ]


def test_blockwise_scoring_matches_brute_force_top_items(spark, monkeypatch):
    monkeypatch.setattr(votes, "HISTORY_BLOCK", 50)
    monkeypatch.setattr(votes, "NEIGHBOUR_BLOCK", 120)
    rng = random.Random(1)
    items_by_customer = {
        "é" * n: {item: rng.choice([0.5, 1.1]) for item in rng.sample(range(40), 5)}
        for n in range(25)
    }
    edges = [
        (item, neighbour, rng.choice([0.1, 0.3]))
        for item in range(5, 35)
        for neighbour in rng.sample(range(40), 12)
    ]
    history = [
        (customer, *entry)
        for customer, items in items_by_customer.items()
        for entry in items.items()
    ]
    scored_rows = votes.score_top_items(
        spark.createDataFrame(
            history, "customer_key STRING, rank BIGINT, strength DOUBLE"
        ),
        spark.createDataFrame(edges, "rank BIGINT, partner_rank BIGINT, weight DOUBLE"),
        count=3,
    ).collect()
    for customer, items in items_by_customer.items():
        expected_scores = Counter()
        for item, neighbour, weight in edges:
            if item in items and neighbour not in items:
                expected_scores[neighbour] += math.ceil(items[item] * weight * 1e9)
        actual = sorted(
            (-score, rank)
            for customer_key, rank, score in scored_rows
            if customer_key == customer
        )
        assert (
            actual[:3]
            == sorted((-score, rank) for rank, score in expected_scores.items())[:3]
        )


def test_upsert_shuffles_only_candidate_target_rows(
    spark, tmp_path, notes, as_if_large
):
    warehouse = Warehouse(spark, str(tmp_path / "a shop's 100% data"))
    warehouse.replace(NOTES, notes)
    with shuffling_under(spark, ROWS * NOTE_BYTES // 4):
        warehouse.upsert(
            NOTES,
            notes.filter("k IS NULL OR k < 9").selectExpr("k", "day", "'new' AS note"),
        )
    assert to_sorted_tuples(
        warehouse.read(NOTES), "count(*)", "count(k)", "count_if(note = 'new')"
    ) == [(ROWS, ROWS - 1, 9)]


def test_large_table_layout_enables_data_skipping_without_shuffle(
    spark, tmp_path, notes, as_if_large
):
    table = replace(NOTES, dated_by="day", sorted_by=["note"], filtered_by=["k"])
    warehouse = Warehouse(spark, str(tmp_path))
    with shuffling_under(spark, 1):
        warehouse.replace(table, notes)
    target_row = notes.filter("k = 777").first()
    assert warehouse.read(table).count() == ROWS
    assert (
        0
        < count_scanned_rows(warehouse.lookup(table, "note", target_row.note))
        <= 0.1 * ROWS
    )
    assert (
        0 < count_scanned_rows(warehouse.lookup(table, "k", target_row.k)) < 0.3 * ROWS
    )
    assert (
        0
        < count_scanned_rows(warehouse.read_between(table, date(2023, 2, 1)))
        < 0.5 * ROWS
    )


def test_random_text_is_compressed_in_tables_and_in_scratch_space(
    spark, tmp_path, notes
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace(NOTES, notes)
    for df in (notes, warehouse.read(NOTES)):
        assert (
            sum(Path(urlparse(file).path).stat().st_size for file in df.inputFiles())
            < 0.7 * ROWS * NOTE_BYTES
        )


def generate_purchases() -> list[dict]:
    rng = random.Random(2)
    return [
        feeds.purchase(rng.randbytes(16).hex(), customer=rng.randbytes(16).hex())
        for _ in range(ROWS)
    ]


def test_get_latest_purchases_shuffles_only_duplicate_keys(
    spark, tmp_path, as_if_large
):
    rows = generate_purchases()
    rows += [
        {**row, "service_fee": 9.0, "landed_at": datetime(2023, 9, 1)}
        for row in rows[:50]
    ]
    log_df = read_feed(spark, feeds.write(tmp_path, purchase_logs=rows), PURCHASE_LOGS)
    with shuffling_under(spark, 20 * ROWS):
        fee_counts = Counter(
            fee
            for _, fee in to_sorted_tuples(
                staging.get_latest_purchases(log_df), "customer_key", "service_fee"
            )
        )
    assert fee_counts == {0.5: ROWS - 50, 9.0: 50}


def test_streaming_large_batches_matches_reference_sql(
    spark, awkward_data, as_if_large
):
    products_df = stream_product_performance(spark, awkward_data.path)
    assert_same_rows(products_df, awkward_data.expected("stream_product_performance"))


def test_merge_actions_are_assigned_without_shuffling_target_table(
    spark, tmp_path, as_if_large
):
    rows = generate_purchases()
    data_dir = feeds.write(
        tmp_path,
        purchase_logs=rows,
        purchase_updates=[*rows[:5], feeds.purchase("new")],
    )
    merged_df = plans.upsert_purchase_updates(spark, data_dir)
    with shuffling_under(spark, ROWS):
        action_counts = Counter(
            action for (action,) in to_sorted_tuples(merged_df, "merge_action")
        )
    assert action_counts == {"kept": ROWS - 5, "updated": 5, "inserted": 1}


def test_candidate_itemsets_are_shuffled_without_item_keys(spark, as_if_large):
    entries_df = spark.range(ROWS).selectExpr(
        "string(id DIV 20) AS purchase_key", "pmod(hash(id), 2000) AS item"
    )
    lines_df = entries_df.distinct().selectExpr(
        "purchase_key", "sha2(string(item), 512) AS item_key"
    )
    baskets = affinity.distinct_baskets(lines_df)
    num_candidates = ROWS * 19 // 2
    with shuffling_under(spark, 50 * num_candidates):
        itemsets_df = affinity.frequent_sets(
            baskets, min_purchases=3, max_size=3
        ).filter("size(items) = 2")
        pairs = to_sorted_tuples(itemsets_df, "items[0]", "items[1]", "purchase_count")
    assert pairs and pairs == to_sorted_tuples(
        affinity.pair_counts(baskets, 3), "item_a", "item_b", "pair_purchases"
    )


@pytest.fixture(scope="module")
def busy_day(tmp_path_factory) -> str:
    """Write feeds with many tea purchases by a few customers on one day in May, plus one purchase in February."""
    rng = random.Random(3)
    keys = [rng.randbytes(16).hex() for _ in range(ROWS - 1)]
    rows = [
        feeds.purchase(key, customer=f"c{n % 8}", service_fee=n / 100)
        for n, key in enumerate(keys)
    ]
    rows.append(feeds.purchase("early", time="2023-02-10 12:00:00 Z"))
    item_logs = [
        feeds.item_log_row(str(month), time=f"2023-0{month}-01 00:00:00 Z", price=month)
        for month in (1, 2, 3)
    ]
    return feeds.write(
        tmp_path_factory.mktemp("busy"), purchase_logs=rows, item_logs=item_logs
    )


def test_id_packing_round_trips_any_string_and_shrinks_hex_ids(spark):
    texts = [
        None,
        "",
        "0",
        "00",
        "0a",
        "0A",
        "abc",
        " ab",
        "ab\n",
        "\x01",
        "\x00ab",
        "thé",
        "0f" * 16,
    ]
    packed_df = ids.pack_ids(
        spark.createDataFrame(list(enumerate(texts)), "n INT, id STRING"), ["id"]
    )
    assert dict(to_sorted_tuples(ids.unpack_ids(packed_df, ["id"]))) == dict(
        enumerate(texts)
    )
    assert to_sorted_tuples(packed_df, "count(DISTINCT id)", "max(length(id))") == [
        (len(texts) - 1, 17)
    ]


def test_initial_shuffle_partitions_scale_with_feed_size(
    spark, busy_day, configure, monkeypatch
):
    configure({sizes.INITIAL_PARTITIONS_OPTION: "8"})
    [file] = Shop.reading(spark, busy_day)[PURCHASE_LOGS].inputFiles()
    assert spark.conf.get(sizes.INITIAL_PARTITIONS_OPTION) == "8"
    monkeypatch.setattr(
        sizes,
        "INPUT_BYTES_PER_PARTITION",
        Path(urlparse(file).path).stat().st_size // 30,
    )
    Shop.reading(spark, busy_day).read(t.STAGED_LINES)
    assert spark.conf.get(sizes.INITIAL_PARTITIONS_OPTION) == "30"


def test_restatement_shuffles_only_lines_near_late_arriving_version(
    spark, busy_day, as_if_large
):
    shop = Shop.writing(spark, busy_day)
    build_tables(
        shop.using({ITEM_LOGS: shop[ITEM_LOGS].filter("log_item_id != '2'")}),
        [t.STAGED_LINES, t.LINE_FACT],
    )
    with shuffling_under(spark, 25 * ROWS):
        changes_df = corrections.restate_line_fact(
            shop, shop[ITEM_LOGS].filter("log_item_id = '2'")
        )
    assert to_sorted_tuples(
        changes_df, "purchase_key", "old_unit_price", "new_unit_price"
    ) == [("early", 1, 2)]


def test_large_fact_restatement_matches_reference_sql(
    spark, awkward_data, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(pricing, "BROADCAST_LIMIT_BYTES", 0)
    changes_df = plans.restate_late_item_versions(
        spark, awkward_data.path, str(tmp_path)
    )
    assert_same_rows(changes_df, awkward_data.expected("restate_late_item_versions"))
    restated_df = t.LINE_FACT.present(Warehouse(spark, str(tmp_path)).read(t.LINE_FACT))
    assert_same_rows(restated_df, awkward_data.expected(t.LINE_FACT.name))


def create_job_and_batch(spark, data_dir: str, job_factory):
    """Return a streaming job and the micro-batch it would receive if the entire feed arrived at once."""
    job = job_factory(Shop.writing(spark, data_dir))
    return job, scratch.materialize(job.track(read_feed(spark, data_dir, job.feed)))


def test_monthly_stream_aggregates_each_purchase_once(spark, busy_day, as_if_large):
    job, batch_df = create_job_and_batch(spark, busy_day, purchases.customer_months)
    with shuffling_under(spark, 70 * ROWS):
        job.apply(batch_df)
    assert to_sorted_tuples(
        job.warehouse.read(job.table), "sum(purchases_this_month)"
    ) == [(ROWS,)]


def test_stream_skips_state_join_for_purchases_ingested_once(
    spark, busy_day, as_if_large
):
    job, batch_df = create_job_and_batch(spark, busy_day, purchases.line_facts)
    with shuffling_under(spark, 25 * ROWS):
        job.apply(batch_df)
    assert batch_df.count() == job.warehouse.read(job.table).count() == ROWS


def test_sales_are_not_shuffled_to_join_small_customer_table(
    spark, busy_day, as_if_large
):
    with shuffling_under(spark, 25 * ROWS):
        assert models.mart_sales_summary(spark, busy_day).count() == ROWS


def test_sales_are_unchanged_when_customers_exceed_broadcast_limit(
    spark, awkward_data, built, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    shop = Shop.reading(spark, built(awkward_data))
    assert not shop.has_few_customers
    assert_same_rows(
        t.SALES.present(shop.compute(t.SALES)), awkward_data.expected(t.SALES.name)
    )


def test_refresh_compares_only_changed_purchases(spark, busy_day, as_if_large):
    shop = Shop.writing(spark, busy_day)
    build_tables(
        shop.using(
            {PURCHASE_LOGS: shop[PURCHASE_LOGS].filter("purchase_key != 'early'")}
        ),
        [t.STAGED_LINES],
    )
    with shuffling_under(spark, 85 * ROWS):
        assert to_sorted_tuples(
            corrections.refresh_staged_lines(shop), "purchase_key", "drift"
        ) == [("early", "missing")]


def test_checksums_detect_moved_nulls_swapped_values_and_missing_rows(spark):
    before = [
        ("same", 1, 2),
        ("moved", 1, None),
        ("swapped", 1, 2),
        ("swapped", 3, 4),
        (None, 5, 6),
    ]
    after = [("same", 1, 2), ("moved", None, 1), ("swapped", 1, 4), ("swapped", 3, 2)]
    old_df, new_df = (
        spark.createDataFrame(rows, "k STRING, a INT, b INT")
        for rows in (before, after)
    )
    _, unchanged_df = sieve.split_by_bloom_filter(
        old_df,
        sieve.hash_expr(["k"]),
        sieve.find_changed_hashes(old_df, new_df, ["k"], old_df.columns),
    )
    assert to_sorted_tuples(unchanged_df, "k") == [("same",)]


def test_payloads_are_shuffled_only_for_duplicate_keys(spark, as_if_large):
    rng, count = random.Random(4), 500
    rows = [
        feeds.item_log_row(str(log_id), note=rng.randbytes(500).hex())
        for log_id in range(count)
    ]
    log_df = scratch.materialize(
        feeds.to_dataframe(spark, ITEM_LOGS, [*rows, feeds.item_log_row("0", price=-1)])
    )
    with shuffling_under(spark, 100 * count):
        prices = to_sorted_tuples(
            staging.stage_items(log_df), "double(product_price_incl_vat)"
        )
    assert prices == [(1.19,)] * count


def test_lines_are_aggregated_into_purchases_with_packed_ids(spark, busy_day):
    lines_df = scratch.materialize(
        t.LINE_FACT.conform(Shop.reading(spark, busy_day)[t.LINE_FACT])
    )
    expected_keys = to_sorted_tuples(lines_df, "purchase_key")
    with shuffling_under(spark, 32 * ROWS):
        assert (
            to_sorted_tuples(facts.purchases(lines_df), "purchase_key") == expected_keys
        )


def test_compressed_csv_files_are_smaller_and_lossless(spark, tmp_path, notes):
    df = notes.selectExpr("k", "day", "IF(k = 1, 'two\\nlines', note) AS note")
    csv_files.write_csv(df, str(tmp_path / "notes"), "gzip")
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("notes/part-*"))
        < 0.7 * ROWS * NOTE_BYTES
    )
    assert to_sorted_tuples(
        csv_files.read_csv(spark, str(tmp_path / "notes"), df.schema)
    ) == to_sorted_tuples(df)


def test_baskets_are_shuffled_by_purchase_only(spark, busy_day, as_if_large):
    with shuffling_under(spark, 70 * ROWS):
        assert models.mart_product_baskets(spark, busy_day).count() == ROWS


def test_ledger_is_not_shuffled_to_look_up_small_customer_set(
    spark, busy_day, as_if_large
):
    job, batch_df = create_job_and_batch(spark, busy_day, purchases.customer_totals)
    with shuffling_under(spark, ROWS):
        job.apply(batch_df)
    assert to_sorted_tuples(job.warehouse.read(job.table), "sum(purchases)") == [
        (ROWS,)
    ]
