from collections import defaultdict
from datetime import date

import pytest

from tests import feeds
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.feeds import item_log_row, promo, purchase
from tillworks.crosscheck import list_reference_queries
from tillworks.reports import queries, sketches

EXACT_REPORTS = [name for name in list_reference_queries() if hasattr(queries, name)]


@pytest.mark.parametrize("name", EXACT_REPORTS)
def test_report_from_warehouse_matches_reference_sql(spark, built, any_data, name):
    assert_same_rows(
        getattr(queries, name)(spark, built(any_data)), any_data.expected(name)
    )


@pytest.mark.parametrize(
    "name", ["revenue_by_month", "returning_customers", "common_baskets"]
)
def test_report_from_raw_feeds_matches_reference_sql(spark, shop_data, name):
    assert_same_rows(
        getattr(queries, name)(spark, shop_data.path), shop_data.expected(name)
    )


def test_summaries_are_sorted_in_display_order(spark, built, shop_data):
    categories = [
        row.delivery_distance_category
        for row in queries.area_served(spark, built(shop_data)).collect()
    ]
    assert categories == ["Very Close", "Close", "Medium", "Far"]
    *months, null_month = [
        row[:2] for row in queries.revenue_by_month(spark, built(shop_data)).collect()
    ]
    assert months == sorted(months) and null_month == (None, None)


def test_approx_thresholds_are_within_one_percentile_of_quartiles(
    spark, built, any_data
):
    buyers = (
        any_data.expected("mart_customer_summary").filter("total_purchases > 0").df()
    )
    thresholds = to_sorted_tuples(
        queries.approx_segment_thresholds(spark, built(any_data))
    )
    assert len(thresholds) == (6 if len(buyers) else 0)
    for measure, percentile, threshold, customer_count in thresholds:
        assert customer_count == len(buyers)
        assert (buyers[measure] == threshold).any()
        assert (buyers[measure] < threshold).sum() <= (
            percentile + 1
        ) / 100 * customer_count
        assert (buyers[measure] <= threshold).sum() >= (
            percentile - 1
        ) / 100 * customer_count


def test_category_reach_counts_distinct_buyers(spark, built, any_data):
    monthly_buyers = (
        any_data.expected("mart_sales_summary")
        .filter("year IS NOT NULL AND customer_key IS NOT NULL")
        .aggregate("item_category, year, month, list(customer_key)")
        .order("year, month")
        .fetchall()
    )
    estimates = {
        row[:3]: row[3:]
        for row in to_sorted_tuples(
            queries.approx_category_reach(spark, built(any_data))
        )
    }
    assert len(estimates) == len(monthly_buyers)
    cumulative_buyers = defaultdict(set)
    for category, year, month, buyers in monthly_buyers:
        cumulative_buyers[category].update(buyers)
        line_count, *buyer_counts = estimates[category, year, month]
        assert line_count == len(buyers)
        assert buyer_counts == pytest.approx(
            [len(set(buyers)), len(cumulative_buyers[category])], rel=0.03, abs=1
        )


def test_category_reach_is_within_tolerance_at_high_cardinality(spark):
    sales_df = spark.range(200_000).selectExpr(
        "'c' AS item_category",
        "2023 AS year",
        "int(id div 100000) + 1 AS month",
        "string(id % 150000) AS customer_key",
    )
    january, february = to_sorted_tuples(
        sketches.category_reach(sales_df),
        "month",
        "monthly_customers",
        "customers_till_date",
    )
    assert [*january, *february] == pytest.approx(
        [1, 100_000, 100_000, 2, 100_000, 150_000], rel=0.03
    )


def assert_frequent_within_bounds(approx_counts, exact_counts):
    estimates = {row[:3]: row[3:] for row in approx_counts}
    assert set(estimates) <= {row[:3] for row in exact_counts}
    for year, month, items, frequency, purchase_count in exact_counts:
        if (year, month, items) in estimates:
            assert frequency >= 0.001 * purchase_count
            assert estimates[year, month, items] == (
                pytest.approx(frequency, abs=0.001 * purchase_count),
                purchase_count,
            )
        else:
            assert frequency < 0.002 * purchase_count


def test_frequent_baskets_are_within_error_bounds(spark, built, any_data):
    exact_counts = (
        any_data.expected("mart_product_baskets")
        .filter("year IS NOT NULL")
        .aggregate("year, month, item_keys_list, count(*) AS frequency")
        .project("*, sum(frequency) OVER (PARTITION BY year, month)")
    )
    assert_frequent_within_bounds(
        to_sorted_tuples(queries.approx_frequent_baskets(spark, built(any_data))),
        exact_counts.fetchall(),
    )


def test_frequent_baskets_are_within_error_bounds_when_sketch_overflows(spark):
    items_expr = "IF(id % 3 = 0, concat('common', int(sqrt(id % 90000))), concat('rare', id)) AS item_keys_list"
    baskets_df = spark.range(300_000).selectExpr(
        "2023 AS year", "1 AS month", items_expr
    )
    exact_counts = to_sorted_tuples(
        baskets_df.groupBy("year", "month", "item_keys_list").count(), "*", "300000"
    )
    approx_counts = to_sorted_tuples(sketches.frequent_baskets(baskets_df))
    assert approx_counts
    assert_frequent_within_bounds(approx_counts, exact_counts)


@pytest.fixture(scope="module")
def tea_shop(tmp_path_factory) -> str:
    """Write feeds with a price history for tea and return the data directory.

    The price is 2 before and after a brand change, 3 in April and 2 again from May.
    A 50% discount applies on 31 March.
    """
    item_versions = [("01", 2, "A"), ("02", 2, "B"), ("04", 3, "B"), ("05", 2, "B")]
    return feeds.write(
        tmp_path_factory.mktemp("tea"),
        item_logs=[
            item_log_row(
                m, time=f"2023-{m}-01 00:00:00 Z", price=p, vat=0, brand_name=b
            )
            for m, p, b in item_versions
        ],
        promos=[promo("2023-03-31", "2023-04-01", "50")],
        purchase_logs=[
            purchase("plain", "2023-01-10 12:00:00 Z", total_basket_value=500.0),
            purchase("promoted", "2023-03-31 23:59:59 Z", [("tea", 3)]),
            purchase("dearer", "2023-04-01 00:00:00 Z", [("tea", 2)]),
            purchase("unpriced", "2023-06-01 12:00:00 Z", [("mate", 1)]),
        ],
    )


def test_promo_items_by_quarter_matches_hand_computed_values(spark, tea_shop):
    assert to_sorted_tuples(queries.promo_items_by_quarter(spark, tea_shop)) == [
        (2023, 1, 3, 75.0, 3.0),
        (2023, 2, 0, 0.0, 0.0),
    ]


def test_item_price_history_matches_hand_computed_values(spark, tea_shop):
    assert [
        (row[1].month, row[2].month, *row[3:])
        for row in to_sorted_tuples(queries.item_price_history(spark, tea_shop))
    ] == [
        (1, 4, 2.0, 2, None, None, 2, 4, 3, 5.0),
        (4, 5, 3.0, 1, 2.0, 50.0, 1, 2, 0, 6.0),
        (5, 12, 2.0, 1, 3.0, -100 / 3, 0, 0, 0, 0.0),
    ]


def test_customer_status_matches_hand_computed_values(spark, tea_shop):
    as_of_dates = [
        date(2023, 6, 1),
        date(2023, 1, 9),
        date(2023, 2, 9),
        date(2023, 2, 10),
        date(2023, 2, 10),
    ]
    columns = (
        "as_of_date",
        "days_since_last_purchase",
        "total_purchases",
        "total_revenue",
        "is_at_risk",
    )
    assert to_sorted_tuples(
        queries.customer_status_as_of(spark, tea_shop, as_of_dates), *columns
    ) == [
        (date(2023, 2, 9), 30, 1, 502.5, False),
        (date(2023, 2, 10), 31, 1, 502.5, True),
        (date(2023, 6, 1), 0, 3, 527.5, False),
    ]
