"""Tests for the physical plan properties that let the jobs scale to large, skewed data."""

import re
from datetime import date, timedelta

import pytest

from tests import feeds
from tests.comparing import assert_same_rows, to_sorted_tuples
from tillworks.models import facts, pricing, products
from tillworks.models import tables as t
from tillworks.operators.frames import with_columns, aggregate_by
from tillworks.operators.joins import lookup, row_size_expr
from tillworks.operators.ranking import top_n_per_group
from tillworks.plans.lineage import Shop
from tillworks.reports import queries

# Scale the AQE skew thresholds down to the test data and disable auto-broadcast to simulate large dimensions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def get_physical_plan(df, run: bool = False) -> str:
    if run:
        df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


@pytest.fixture
def stored(spark, built, shop_data):
    return Shop.reading(spark, built(shop_data))


@pytest.fixture
def hot_lines(stored):
    """Return skewed staged lines, half of which share the same customer, item and order timestamp."""
    first_row = (
        stored[t.LINE_FACT]
        .selectExpr("item_key", "unix_micros(time_order_received_utc) AS micros")
        .first()
    )
    is_hot = "hash(purchase_key) % 2 = 0"
    return with_columns(
        stored[t.STAGED_LINES].repartition(8),
        customer_key=f"IF({is_hot}, 'guest', customer_key)",
        item_key=f"IF({is_hot}, '{first_row.item_key}', item_key)",
        time_order_received_utc=f"IF({is_hot}, timestamp_micros({first_row.micros}), time_order_received_utc)",
    )


def test_pricing_uses_skew_join_for_hot_item(stored, hot_lines, configure, monkeypatch):
    configure(LARGE_DATA_CONF)
    monkeypatch.setattr(pricing, "BROADCAST_LIMIT_BYTES", 0)
    plan = get_physical_plan(
        t.LINE_FACT.conform(
            facts.line_items(hot_lines, *stored.read(t.ITEMS, t.PROMOTIONS))
        ),
        run=True,
    )
    assert re.search(r"SortMergeJoin\(skew=true\) \[_point_key", plan)


def test_lookup_uses_skew_join_against_aggregated_dimension(hot_lines, configure):
    configure(LARGE_DATA_CONF)
    customers_df = aggregate_by(hot_lines, ["customer_key"], since="min(order_date)")
    assert "skew=true" not in get_physical_plan(
        hot_lines.join(customers_df, "customer_key", "left"), run=True
    )
    assert "skew=true" in get_physical_plan(
        lookup(hot_lines, customers_df, ["customer_key"]), run=True
    )


@pytest.mark.parametrize(
    "table", [t.SALES, t.PRODUCT_PERFORMANCE], ids=lambda table: table.name
)
def test_skew_and_shuffle_joins_match_reference(
    spark, awkward_data, configure, monkeypatch, table
):
    monkeypatch.setattr(pricing, "BROADCAST_LIMIT_BYTES", 0)
    configure(
        {**LARGE_DATA_CONF, "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1"}
    )
    assert_same_rows(
        table.present(Shop.reading(spark, awkward_data.path)[table]),
        awkward_data.expected(table.name),
    )


def test_item_version_promotion_join_supports_skew_splitting(stored, configure):
    configure(LARGE_DATA_CONF)
    plan = get_physical_plan(
        pricing.build_price_timeline(*stored.read(t.ITEMS, t.PROMOTIONS)).stretches
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\([^\n]*isnull\(\w*cell[^\n]*ENSURE_REQUIREMENTS",
                plan,
            )
        )
        == 2
    )


def test_prices_are_broadcast_only_within_size_limit(stored, monkeypatch):
    timeline = pricing.build_price_timeline(*stored.read(t.ITEMS, t.PROMOTIONS))
    assert "BroadcastHashJoin [_point_key" in get_physical_plan(
        timeline.attach(stored[t.STAGED_LINES])
    )
    [(size_bytes,)] = to_sorted_tuples(
        timeline.stretches, f"sum({row_size_expr(timeline.stretches)})"
    )
    monkeypatch.setattr(pricing, "BROADCAST_LIMIT_BYTES", size_bytes - 1)
    assert "SortMergeJoin [_point_key" in get_physical_plan(stored.compute(t.LINE_FACT))


def test_sales_mart_does_not_repeat_price_join(stored):
    assert "_point_key" not in get_physical_plan(stored.compute(t.SALES))


def test_default_grid_splits_later_years_into_separate_cells(spark, tmp_path):
    start_dates = [date(2025, 1, 1) + timedelta(days=7 * week) for week in range(52)]
    promos = [
        feeds.promo(str(day), str(day + timedelta(days=3))) for day in start_dates
    ]
    shop = Shop.reading(
        spark, feeds.write(tmp_path, item_logs=[feeds.item_log_row("1")], promos=promos)
    )
    timeline = pricing.build_price_timeline(*shop.read(t.ITEMS, t.PROMOTIONS))
    cell_expr = timeline.grid.cell(
        "date_from_unix_date(int(unix_seconds(price_from) DIV 86400))"
    )
    rows_per_cell = [
        count
        for _, count in aggregate_by(
            timeline.stretches, [cell_expr], n="count(*)"
        ).collect()
    ]
    assert sum(rows_per_cell) > 104 and max(rows_per_cell) <= 11


def test_raw_feed_report_parses_json_once_without_python_udfs_or_unused_joins(
    spark, shop_data
):
    plan = get_physical_plan(queries.revenue_by_month(spark, shop_data.path))
    assert len(re.findall(r"parseJson\([^\n]*?item_basket_description", plan)) == 1
    assert "partial_max_by" in plan
    assert not re.search("Python|Cartesian|NestedLoop|first_purchase_date", plan)


def test_mart_report_uses_column_pruning_and_predicate_pushdown(
    spark, built, shop_data
):
    plan = get_physical_plan(queries.item_price_and_quantity(spark, built(shop_data)))
    assert "GreaterThanOrEqual(order_date,2023-01-01)" in plan and "Join" not in plan
    assert re.search("ReadSchema: (.*)", plan)[1].count(":") == 5


def test_incremental_pricing_excludes_old_history(stored):
    dimension_dfs = stored.read(t.ITEMS, t.PROMOTIONS)
    recent_timeline = pricing.build_price_timeline(
        *dimension_dfs, since=date(2024, 1, 30)
    )
    assert (
        recent_timeline.stretches.count()
        < pricing.build_price_timeline(*dimension_dfs).stretches.count() / 8
    )


def test_market_position_avoids_category_wide_windows_over_products(
    stored, monkeypatch
):
    monkeypatch.setattr(products, "materialize", lambda df: df)
    metrics_df = stored[t.PRODUCT_PERFORMANCE].selectExpr(*t.PRODUCT_METRICS)
    windows = [
        line
        for line in get_physical_plan(
            products.with_market_position(metrics_df)
        ).splitlines()
        if " Window [" in line
    ]
    assert windows and all(
        "item_key" in window or "sum(_rows" in window for window in windows
    )


def test_top_n_per_group_limits_before_shuffle(stored):
    earliest_df = top_n_per_group(stored[t.LINE_FACT], 50, "item_key", "order_date")
    assert re.search("WindowGroupLimit .*Partial", get_physical_plan(earliest_df))
