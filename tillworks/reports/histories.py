"""Historical reports: point-in-time customer status and item price history."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillworks.functions import labels
from tillworks.functions.numbers import ratio, sum_if
from tillworks.functions.times import date_literal
from tillworks.models.pricing import build_range_join_grid
from tillworks.operators.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillworks.operators.intervals import (
    add_validity_intervals,
    find_skewed_cells,
    interval_join,
)
from tillworks.settings import DEFAULTS, Settings


def customer_status(
    staged_lines: DataFrame,
    purchases: DataFrame,
    as_of_dates: Iterable[date],
    idle_days: int = 30,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each customer's recency, totals and segments per as-of date, using orders on or before that date.

    Unpriced orders count towards the last purchase date but not the totals. Each order is aggregated once, under the
    earliest as-of date on or after its order date, so purchases aren't reprocessed for every date. A customer has at
    most one row per date, regardless of their order count.
    """
    date_literals = [
        date_literal(as_of_date) for as_of_date in sorted(set(as_of_dates))
    ]
    if not date_literals:
        raise ValueError("no as-of date is given")
    orders = union_by_name(
        [
            project(staged_lines, "customer_key", "order_date"),
            project(
                purchases,
                "customer_key",
                "order_date",
                "total_order_value",
                is_priced="true",
            ),
        ]
    )
    period_totals = aggregate_by(
        orders.filter(
            f"customer_key IS NOT NULL AND order_date <= {date_literals[-1]}"
        ),
        [
            "customer_key",
            f"{_binary_search_expr('order_date', date_literals)} AS seen_at",
        ],
        last_day="max(order_date)",
        purchases="count(is_priced)",
        revenue="coalesce(sum(total_order_value), 0)",
    )
    customer_window = "OVER (PARTITION BY customer_key ORDER BY seen_at)"
    running_totals = with_columns(
        period_totals,
        last_purchase_date=f"max(last_day) {customer_window}",
        total_purchases=f"sum(purchases) {customer_window}",
        total_revenue=f"sum(revenue) {customer_window}",
        holds_for=f"lead(seen_at, 1, {len(date_literals)}) {customer_window} - seen_at",
    )
    snapshots = with_columns(
        running_totals,
        as_of_date=f"explode(slice(array({', '.join(date_literals)}), seen_at + 1, holds_for))",
    )
    recency_expr = "datediff(as_of_date, last_purchase_date)"
    value_segment = labels.value_segment("total_revenue", settings.value_limits)
    return project(
        snapshots,
        "as_of_date",
        "customer_key",
        "last_purchase_date",
        days_since_last_purchase=recency_expr,
        recency_category=labels.recency_band(recency_expr),
        total_purchases="total_purchases",
        total_revenue="total_revenue",
        customer_segment=labels.frequency_segment(
            "total_purchases", settings.frequency_limits
        ),
        customer_value_segment=value_segment,
        is_at_risk=f"{value_segment} = '{labels.VALUE_SEGMENTS[-1]}' AND {recency_expr} > {idle_days}",
    )


def price_history(
    items: DataFrame, lines: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per item and period of constant catalog price, with the price change and sales in that period.

    Each version is matched to its predecessor by an equi-join on the change timestamp, so no task has to sort an
    item's full history.
    """
    versions = project(
        items.filter("valid_from < valid_to"),
        "item_key",
        "valid_from",
        "valid_to",
        price="product_price_incl_vat",
    )
    previous_versions = project(
        versions,
        "item_key",
        valid_from="valid_to",
        previous_price="price",
        follows="true",
    )
    version_pairs = versions.join(previous_versions, ["item_key", "valid_from"], "left")
    period_starts = version_pairs.filter(
        "follows IS NULL OR NOT price <=> previous_price"
    ).drop("follows", "valid_to")
    periods = add_validity_intervals(
        period_starts, "item_key", "valid_from", tiebreak="price"
    )

    events = union_by_name(
        [
            project(versions, "item_key", at="valid_from", is_version="true"),
            project(
                lines,
                *"item_key item_count is_on_promotion line_item_value_after_discount".split(),
                at="time_order_received_utc",
                is_version="false",
            ),
        ]
    )
    grid = build_range_join_grid(settings)
    skewed_cells = find_skewed_cells(versions, "item_key", "valid_from", grid)
    pct_change_expr = ratio("100 * (price - previous_price)", "previous_price")
    return aggregate_by(
        interval_join(
            events,
            periods,
            "item_key",
            "at",
            "valid_from",
            "valid_to",
            grid,
            crowded=skewed_cells,
        ),
        ["item_key", "valid_from", "valid_to", "price"],
        version_count="count_if(is_version)",
        previous_price="max(previous_price)",
        price_change_pct=f"max(IF(price > 0 AND previous_price > 0, {pct_change_expr}, NULL))",
        purchase_count="count_if(NOT is_version)",
        units="coalesce(sum(item_count), 0)",
        promoted_units=sum_if("is_on_promotion", "item_count"),
        revenue="coalesce(sum(line_item_value_after_discount), 0)",
    )


def _binary_search_expr(date_expr: str, dates: Sequence[str], offset: int = 0) -> str:
    """Build a SQL binary search for the index of the first of the sorted ``dates`` on or after ``date_expr``."""
    if len(dates) == 1:
        return str(offset)
    mid = len(dates) // 2
    left = _binary_search_expr(date_expr, dates[:mid], offset)
    right = _binary_search_expr(date_expr, dates[mid:], offset + mid)
    return f"IF({date_expr} <= {dates[mid - 1]}, {left}, {right})"
