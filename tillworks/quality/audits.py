"""Data quality audits for known defects in the raw feeds and how the models handle them."""

from pyspark.sql import DataFrame

from tillworks.functions.labels import case_when
from tillworks.functions.numbers import COUNT_TYPE, MONEY_TYPE, percent, sum_if
from tillworks.models.pricing import build_range_join_grid
from tillworks.models.sales import add_date_attributes
from tillworks.models.staging import PURCHASE_AMOUNTS, parse_baskets, parse_payloads
from tillworks.models.tables import LINE_KEY, STAGED_PROMOS
from tillworks.operators.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillworks.operators.intervals import interval_join
from tillworks.operators.joins import lookup
from tillworks.settings import DEFAULTS, Settings


def profile_duplicates(item_logs: DataFrame) -> DataFrame:
    """Count raw log IDs by duplicate pattern, based on how prices differ between rows with the same ID."""
    id_stats = aggregate_by(
        parse_payloads(item_logs),
        ["log_item_id"],
        copies="count(*)",
        prices="count(logged_price)",
        lowest="min(logged_price)",
        highest="max(logged_price)",
    )
    pattern_expr = case_when(
        [
            "copies = 1",
            "prices = 0 OR (prices = copies AND lowest = highest)",
            "prices < copies",
            "lowest <= 0",
        ],
        [
            "single",
            "same_price",
            "null_price",
            "non_positive_price",
            "different_prices",
        ],
    )
    patterns = aggregate_by(
        id_stats,
        [f"{pattern_expr} AS pattern"],
        log_ids="count(*)",
        raw_rows="sum(copies)",
    )
    # The unpartitioned window is safe because it covers at most five rows.
    return with_columns(patterns, pct_of_ids=percent("log_ids", "sum(log_ids) OVER ()"))


def suggest_missing_brands(staged_items: DataFrame) -> DataFrame:
    """For each item version without a brand, suggest the longest known brand that is a prefix of its name.

    Names are exploded into whole-word prefixes and equi-joined to the brands to avoid a cross join.
    Prefixes longer than the longest brand can't match, so they aren't generated.
    """
    item_columns = ["log_item_id", "item_key", "item_name_en", "item_category"]
    brands = project(
        staged_items.filter("brand_name != ''"), "brand_name", opening="brand_name"
    ).distinct()
    unbranded = project(
        staged_items.filter("brand_name IS NULL"), *item_columns
    ).withColumn(
        "longest_brand", brands.selectExpr("max(char_length(brand_name))").scalar()
    )
    word_ends_expr = """filter(
        sequence(1, least(char_length(item_name_en), coalesce(longest_brand, 1))),
        length -> substr(item_name_en, length + 1, 1) IN ('', ' ', ','))"""
    prefixes = with_columns(
        with_columns(unbranded, word_ends=word_ends_expr),
        opening="explode_outer(transform(word_ends, length -> left(item_name_en, length)))",
    )
    return aggregate_by(
        lookup(prefixes, brands, ["opening"]),
        item_columns,
        suggested_brand="max_by(brand_name, char_length(brand_name))",
    )


def audit_dropped_lines(
    staged_lines: DataFrame, items: DataFrame, dates: DataFrame
) -> DataFrame:
    """Count staged lines by the first reason they are dropped from the facts or monthly marts, or as 'kept'.

    An item's versions are contiguous, so one validity range per item is enough to check whether any covers an order.
    """
    validity_ranges = aggregate_by(
        items, ["item_key"], listed_from="min(valid_from)", listed_to="max(valid_to)"
    )
    drop_reasons = {
        "no_item_key": "item_key IS NULL",
        "no_order_time": "time_order_received_utc IS NULL",
        "unknown_item": "listed_from IS NULL",
        "no_valid_version": "time_order_received_utc < listed_from OR time_order_received_utc >= listed_to",
        "outside_calendar": "year IS NULL",
        "no_customer": "customer_key IS NULL",
    }
    return aggregate_by(
        add_date_attributes(lookup(staged_lines, validity_ranges, ["item_key"]), dates),
        [
            f"{case_when(list(drop_reasons.values()), [*drop_reasons, 'kept'])} AS outcome"
        ],
        line_count="count(*)",
        purchase_count="count(DISTINCT purchase_key)",
        item_count="sum(item_count)",
    )


def find_promo_overlaps(
    staged_lines: DataFrame, staged_promos: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all matches and the match count for each line that matches more than one promotion row.

    Identical promotion rows are deduplicated before the join and expanded again in the result.
    """
    distinct_promos = aggregate_by(
        staged_promos, STAGED_PROMOS.columns, copies="count(*)"
    )
    matches = _join_promo_windows(staged_lines, distinct_promos, settings)
    counted_matches = with_columns(
        matches, match_count="sum(copies) OVER (PARTITION BY purchase_key, item_key)"
    )
    overlaps = with_columns(
        counted_matches.filter("match_count > 1"), copy="explode(sequence(1, copies))"
    )
    return overlaps.selectExpr(
        *LINE_KEY,
        *"order_date promo_start_date promo_end_date promo_type discount_percentage match_count".split(),
    )


def classify_promotion_outcomes(
    sales: DataFrame,
    items: DataFrame,
    staged_promos: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Label each distinct promotion as 'applied', or with the first reason it was never applied to a line.

    'outbid' means that the item sold during the promotion window, but always under a better promotion.
    """
    promo_columns = STAGED_PROMOS.columns
    promo_terms = "promo_start_date, promo_end_date, promo_type"
    distinct_promos = aggregate_by(staged_promos, promo_columns, copies="count(*)")
    daily_sales = aggregate_by(
        sales.filter("is_on_promotion"),
        [
            "item_key",
            "order_date",
            f"struct({promo_terms}, promo_discount_percentage AS discount_percentage) AS winner",
        ],
        lines="count(*)",
    )
    usage = aggregate_by(
        union_by_name(
            [
                distinct_promos,
                _join_promo_windows(
                    daily_sales, distinct_promos.drop("copies"), settings
                ),
            ]
        ),
        promo_columns,
        copies="sum(copies)",
        lines_covered="coalesce(sum(lines), 0)",
        lines_priced=sum_if(
            f"winner = struct({promo_terms}, discount_percentage)", "lines"
        ),
    )
    reasons = {
        "unreadable_window": "promo_start_date IS NULL OR promo_end_date IS NULL",
        "empty_window": "promo_end_date <= promo_start_date",
        "unknown_item": "is_current IS NULL",
        "no_sales": "lines_covered = 0",
        "outbid": "lines_priced = 0",
    }
    return project(
        lookup(
            usage,
            project(items.filter("is_current"), "item_key", "is_current"),
            ["item_key"],
        ),
        *usage.columns,
        outcome=case_when(list(reasons.values()), [*reasons, "applied"]),
    )


def find_basket_mismatches(
    staged_lines: DataFrame, priced_lines: DataFrame
) -> DataFrame:
    """Return purchases whose logged basket value can't be verified or is off by more than a cent per priced line."""
    logged_values = project(
        staged_lines,
        "purchase_key",
        "order_date",
        logged="total_basket_value",
        staged="true",
    )
    computed_values = project(
        priced_lines, "purchase_key", priced="line_item_value_after_discount"
    )
    purchases = aggregate_by(
        union_by_name([logged_values, computed_values]),
        ["purchase_key"],
        order_date="max(order_date)",
        staged_lines="count(staged)",
        priced_lines="count(priced)",
        logged_value="max(logged)",
        priced_value="sum(priced)",
        difference="max(logged) - sum(priced)",
    )
    return purchases.filter(
        "difference IS NULL OR abs(difference) > 0.01 * priced_lines"
    )


def find_oversized_numbers(purchase_logs: DataFrame, item_logs: DataFrame) -> DataFrame:
    """Return finite raw amounts and counts that overflow their exact numeric types and become null in staging."""
    map_args = ", ".join(f"'{name}', string({name})" for name in PURCHASE_AMOUNTS)
    source_columns = ("'purchase_logs' AS feed", "purchase_key AS row_key")
    amounts = project(
        purchase_logs, *source_columns, f"explode(map({map_args})) AS (field, value)"
    )
    counts = project(
        parse_baskets(purchase_logs),
        *source_columns,
        field="'item_count'",
        value="explode(entries.item_count)",
    )
    prices = project(
        parse_payloads(item_logs),
        feed="'item_logs'",
        row_key="log_item_id",
        field="'product_base_price'",
        value="get(state.price_attributes, 0).product_base_price",
    )
    is_finite = "abs(try_cast(value AS DOUBLE)) < double('Infinity')"
    return union_by_name(
        df.filter(f"{is_finite} AND try_cast(value AS {data_type}) IS NULL")
        for df, data_type in [
            (prices, MONEY_TYPE),
            (amounts, MONEY_TYPE),
            (counts, COUNT_TYPE),
        ]
    )


def _join_promo_windows(
    orders: DataFrame, promos: DataFrame, settings: Settings
) -> DataFrame:
    window_bounds = ("promo_start_date", "promo_end_date")
    return interval_join(
        orders,
        promos,
        "item_key",
        "order_date",
        *window_bounds,
        build_range_join_grid(settings),
    )
