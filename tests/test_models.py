"""Test the fifteen model tables against reference SQL on full datasets and against hand-computed values."""

import json
from dataclasses import replace
from datetime import date, datetime

import pytest

from tests import feeds
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.feeds import item_log_row, promo, purchase
from tillworks.models import pricing, queries
from tillworks.models import tables as t
from tillworks.plans.lineage import MODELS, Shop
from tillworks.quality.queries import oversized_numbers
from tillworks.settings import DEFAULTS, Settings


@pytest.fixture
def shop_of(spark, tmp_path):
    def create_shop(settings=DEFAULTS, **rows_by_feed):
        return Shop.reading(spark, feeds.write(tmp_path, **rows_by_feed), settings)

    return create_shop


@pytest.mark.parametrize("table", MODELS, ids=lambda table: table.name)
def test_built_table_matches_reference_sql(spark, built, any_data, table):
    assert_same_rows(
        table.present(Shop.reading(spark, built(any_data))[table]),
        any_data.expected(table.name),
    )


@pytest.mark.parametrize(
    "query", [queries.product_monthly_metrics, queries.product_monthly_growth]
)
def test_product_mart_intermediates_match_reference_sql(spark, built, any_data, query):
    assert_same_rows(query(spark, built(any_data)), any_data.expected(query.__name__))


@pytest.mark.parametrize(
    "query",
    [
        queries.mart_sales_summary,
        queries.mart_product_baskets,
        queries.mart_customer_monthly_summary,
        queries.mart_category_product_performance,
    ],
)
def test_mart_from_raw_feeds_matches_reference_sql(spark, awkward_data, query):
    assert_same_rows(
        query(spark, awkward_data.path), awkward_data.expected(query.__name__)
    )


def test_staged_lines_use_only_latest_purchase_record(shop_of):
    earlier = datetime(2023, 5, 11)
    latest = purchase(
        "p",
        basket=[("tea", 1), (None, 1), ("tea", 2.5), ("Tea", None), (None, 4)],
        service_fee=1.005,
    )
    emptied_basket_logs = [purchase("q", landed=earlier), purchase("q", basket="[]")]
    shop = shop_of(
        purchase_logs=[
            latest,
            purchase("p", basket=[("gone", 1)], landed=earlier),
            latest,
            *emptied_basket_logs,
        ]
    )
    assert to_sorted_tuples(
        shop[t.STAGED_LINES], "purchase_key", "item_key", "item_count", "service_fee"
    ) == [
        ("p", "Tea", None, 1.01),
        ("p", "tea", 4, 1.01),
        ("p", None, 5, 1.01),
    ]


def test_item_deduplication_prefers_positive_price_then_non_null_then_latest_load(
    shop_of,
):
    later = datetime(2023, 9, 1)
    duplicate_prices = {
        "a": (2.0, None),
        "b": (2.0, -2.0),
        "c": (2.0, 3.0),
        "d": (-2.0, None),
        "e": (0.004, 0),
    }
    item_logs = [
        row
        for key, (first_price, second_price) in duplicate_prices.items()
        for row in (
            item_log_row(key, price=first_price),
            item_log_row(key, price=second_price, vat=7, landed=later),
        )
    ]
    staged_df = shop_of(item_logs=item_logs)[t.STAGED_ITEMS]
    assert to_sorted_tuples(
        staged_df, "log_item_id", "product_price_incl_vat", "vat_rate_percent"
    ) == [
        ("a", 2.0, 19),
        ("b", 2.0, 19),
        ("c", 3.0, 7),
        ("d", -2.0, 19),
        ("e", 0.0, 19),
    ]


def test_missing_english_name_falls_back_to_first_entry(shop_of):
    german = {"lang": "de", "value": "Tee"}
    names = [
        [german, {"lang": "en", "value": "Tea"}],
        [german],
        [german, {"lang": "en"}],
        [],
        None,
    ]
    shop = shop_of(
        item_logs=[item_log_row(str(key), name=name) for key, name in enumerate(names)]
    )
    assert [
        name
        for _, name in to_sorted_tuples(
            shop[t.STAGED_ITEMS], "log_item_id", "item_name_en"
        )
    ] == [
        "Tea",
        "Tee",
        "Tee",
        None,
        None,
    ]


@pytest.mark.parametrize("broadcast_limit", [0, pricing.BROADCAST_LIMIT_BYTES])
def test_line_joins_item_version_valid_at_order_time(
    shop_of, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(pricing, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    item_logs = [
        item_log_row("1", time="2023-01-01 00:00:00 Z", price=1),
        item_log_row("2", time="2023-03-01 12:00:00 Z", price=2),
        item_log_row("3", time="2023-03-01 12:00:00 Z", price=3),
    ]
    orders = [
        purchase("too early", "2022-12-31 23:59:59.999999 Z"),
        purchase("at start", "2023-01-01 00:00:00 Z"),
        purchase("just before", "2023-03-01 11:59:59.999999 Z"),
        purchase("on change", "2023-03-01 12:00:00 Z"),
        purchase("way later", "2090-01-01 00:00:00 Z"),
        purchase("unknown item", basket=[("mate", 1)]),
    ]
    shop = shop_of(item_logs=item_logs, purchase_logs=orders)
    assert to_sorted_tuples(
        shop[t.LINE_FACT], "purchase_key", "unit_price_at_purchase"
    ) == [
        ("at start", 1.0),
        ("just before", 1.0),
        ("on change", 3.0),
        ("way later", 3.0),
    ]


def test_highest_discount_applies_to_net_price(shop_of):
    promos = [
        promo("2023-05-10", "2023-05-13", "10"),
        *[promo("2023-05-12", "2023-05-13", "25")] * 2,
    ]
    orders = [
        purchase(f"{day:02}", f"2023-05-{day:02} 00:00:00 Z", [("tea", 3)])
        for day in (9, 10, 12, 13)
    ]
    shop = shop_of(
        item_logs=[item_log_row("1", price=1.99, vat=7)],
        promos=promos,
        purchase_logs=orders,
    )
    # The net price is 1.86, so the price including VAT is 1.79118 at 10% off and 1.49265 at 25% off.
    assert to_sorted_tuples(
        shop[t.LINE_FACT], "purchase_key", "is_on_promotion", *t.LINE_AMOUNT_COLUMNS
    ) == [
        ("09", False, 1.99, 5.97, 5.97, 0.0),
        ("10", True, 1.79, 5.97, 5.37, 0.60),
        ("12", True, 1.49, 5.97, 4.48, 1.49),
        ("13", False, 1.99, 5.97, 5.97, 0.0),
    ]


def test_order_dates_and_promotions_use_business_time_zone(shop_of):
    shop = shop_of(
        item_logs=[item_log_row("1")],
        promos=[promo("2023-07-01", "2023-07-02")],
        purchase_logs=[purchase("p", "2023-06-30 22:30:00 Z")],
    )
    berlin_shop = replace(shop, settings=Settings(time_zone="Europe/Berlin"))
    assert to_sorted_tuples(shop[t.LINE_FACT], "order_date", "is_on_promotion") == [
        (date(2023, 6, 30), False)
    ]
    assert to_sorted_tuples(
        berlin_shop[t.LINE_FACT], "order_date", "is_on_promotion"
    ) == [(date(2023, 7, 1), True)]


def test_growth_skips_months_without_sales_and_item_rename_does_not_split_month(
    shop_of,
):
    item_logs = [
        item_log_row("1", price=1),
        item_log_row(
            "2", time="2023-04-15 00:00:00 Z", price=1, name=[{"value": "Chai"}]
        ),
    ]
    units_sold = {"2023-01-05": 4, "2023-04-05": 2, "2023-04-20": 3}
    shop = shop_of(
        item_logs=item_logs,
        purchase_logs=[
            purchase(day, f"{day} 10:00:00 Z", [("tea", n)])
            for day, n in units_sold.items()
        ],
    )
    columns = "month item_name_en revenue revenue_growth_mom_pct customer_count_till_date growth_trend".split()
    assert to_sorted_tuples(shop[t.PRODUCT_PERFORMANCE], *columns) == [
        (1, "Acme Tea", 4.0, None, 1, "New"),
        (4, "Chai", 5.0, 25.0, 2, "On Track"),
    ]


def test_revenue_reconciles_across_layers(spark, built, shop_data):
    shop = Shop.reading(spark, built(shop_data))

    def sum_column(table, column, condition="true"):
        return shop[table].filter(condition).selectExpr(f"sum({column})").first()[0]

    revenue_column = "line_item_value_after_discount"
    assert sum_column(t.LINE_FACT, revenue_column) == sum_column(
        t.SALES, revenue_column
    )
    assert sum_column(t.SALES, revenue_column, "year IS NOT NULL") == sum_column(
        t.PRODUCT_PERFORMANCE, "revenue"
    )
    order_value = sum_column(
        t.PURCHASE_FACT, "total_order_value", "customer_key IS NOT NULL"
    )
    assert order_value == sum_column(t.CUSTOMER_SUMMARY, "total_revenue")


def test_json_parsing_tolerates_mistyped_elements_but_rejects_trailing_text(shop_of):
    price_attributes = [{"product_base_price": 2, "vat_rate_in_percent": 7}, "x"]
    item_logs = [
        item_log_row(
            "1",
            name=[{"lang": "en", "value": "Tea"}, 7],
            price_attributes=price_attributes,
        ),
        item_log_row("2", text='{"brand_name":"A"},"x":1'),
    ]
    shop = shop_of(
        item_logs=item_logs,
        purchase_logs=[
            purchase("p", basket='[{"item_key":"tea","item_count":1}],"x":1')
        ],
    )
    assert to_sorted_tuples(
        shop[t.STAGED_ITEMS],
        "brand_name",
        "item_name_en",
        "product_price_incl_vat",
        "vat_rate_percent",
    ) == [
        ("Acme", "Tea", 2.0, 7),
        (None, None, None, None),
    ]
    assert shop[t.STAGED_LINES].isEmpty()


def test_large_amounts_are_preserved_and_overflows_are_reported(spark, shop_of):
    orders = [
        purchase(
            "huge", basket=[("tea", 4)], total_basket_value=1e24, service_fee=1e16
        ),
        purchase(
            "beyond",
            basket=[("gum", 10**18)],
            service_fee=1e30,
            courier_base_fee=float("inf"),
        ),
    ]
    shop = shop_of(
        item_logs=[
            item_log_row("1", price=1e16),
            item_log_row("2", "cola", price=1e40),
        ],
        purchase_logs=orders,
    )
    assert to_sorted_tuples(
        shop[t.PURCHASE_FACT],
        "service_fee",
        "total_basket_value_before_discounts",
        "avg_item_price",
    ) == [(1e16, 4e16, 2.5e23)]
    assert to_sorted_tuples(
        oversized_numbers(spark, shop.data_dir), "row_key", "field", "double(value)"
    ) == [
        ("2", "product_base_price", 1e40),
        ("beyond", "item_count", 1e18),
        ("beyond", "service_fee", 1e30),
    ]


def test_basket_parsing_is_independent_of_json_formatting(shop_of):
    entries = [
        {"item_key": f"é, [{n % 9000}]", "item_count": n % 3} for n in range(20_000)
    ]
    format_options = [{}, {"separators": (",", ":"), "sort_keys": True}, {"indent": 1}]
    texts = [
        json.dumps(entries, ensure_ascii=False, **options) for options in format_options
    ]
    lines_df = shop_of(
        purchase_logs=[purchase(str(n), basket=text) for n, text in enumerate(texts)]
    )[t.STAGED_LINES]
    assert to_sorted_tuples(
        lines_df.groupBy("item_key", "item_count").count(), "count(*)", "min(count)"
    ) == [(9000, 3)]
