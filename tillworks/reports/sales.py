"""Sales, fee and promotion reports.

The sales mart repeats a purchase's fees and basket value on every line item. The established reports sum them
at line grain, which weights each purchase by its line count; the accompanying ``_counted_once`` columns give
the same metric at purchase grain. After a merge, a purchase can have lines from two versions; the purchase-level
values then come from the line with the latest order time.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import (
    mean,
    percent,
    quotient,
    ratio,
    rounded_mean,
    sum_if,
)
from tillworks.functions.times import date_literal
from tillworks.models.pricing import build_range_join_grid
from tillworks.operators.frames import with_columns, project, aggregate_by
from tillworks.operators.intervals import interval_join
from tillworks.operators.ranking import top_n
from tillworks.settings import DEFAULTS, Settings

MONTH = ("year", "month", "month_name")
PRODUCT = ("item_category", "item_name_en")
REPORT_START = date(2023, 1, 1)


def area_served(sales: DataFrame) -> DataFrame:
    """Aggregate purchase count, average distance and basket value by delivery distance category."""
    group_cols = ["delivery_distance_category"]
    return aggregate_by(
        _aggregate_by_purchase(
            sales, group_cols, ["delivery_distance_meters", "total_basket_value"]
        ),
        group_cols,
        total_purchases="count(*)",
        total_line_items="sum(lines)",
        avg_distance_meters=_mean_over_lines("delivery_distance_meters"),
        total_revenue=_sum_over_lines("total_basket_value"),
        revenue_counted_once="sum(total_basket_value)",
    )


def top_items_sold(
    sales: DataFrame, since: date = REPORT_START, limit: int = 20
) -> DataFrame:
    """Return the top products by units sold, with the range of prices paid. Products are keyed by category and name."""
    products = aggregate_by(
        sales.filter(f"order_date >= {date_literal(since)}"),
        PRODUCT,
        avg_price=rounded_mean("unit_price_at_purchase"),
        min_price="min(unit_price_at_purchase)",
        max_price="max(unit_price_at_purchase)",
        total_quantity_sold="sum(item_count)",
        purchase_count="count(DISTINCT purchase_key)",
    )
    return top_n(products, limit, by="total_quantity_sold", ties=PRODUCT)


def item_price_and_quantity(sales: DataFrame, since: date = REPORT_START) -> DataFrame:
    """Return the unit price averaged over line items and the units sold, by category and product name."""
    return aggregate_by(
        sales.filter(f"order_date >= {date_literal(since)}"),
        PRODUCT,
        avg_price=mean("unit_price_at_purchase"),
        total_quantity="sum(item_count)",
    )


def promo_items_by_month(sales: DataFrame) -> DataFrame:
    """Return monthly units, line items and purchases on promotion, and the promoted share of all units."""
    promoted_units = sum_if("is_on_promotion", "item_count")
    return aggregate_by(
        sales,
        ["year", "quarter", "month", "month_name"],
        items_on_promotion=promoted_units,
        line_items_on_promotion="count_if(is_on_promotion)",
        purchases_with_promotions="count(DISTINCT IF(is_on_promotion, purchase_key, NULL))",
        promotion_percentage=percent(promoted_units, "sum(item_count)"),
    )


def promo_items_by_quarter(sales: DataFrame) -> DataFrame:
    """Return quarterly units on promotion, their share of all units and the total discount cost."""
    promoted_units = sum_if("is_on_promotion", "item_count")
    return aggregate_by(
        sales,
        ["year", "quarter"],
        items_on_promo=promoted_units,
        promotion_percentage=percent(promoted_units, "sum(item_count)"),
        discount_cost="sum(discount_amount)",
    )


def fees_vs_basket_by_month(sales: DataFrame) -> DataFrame:
    """Compare service and courier fees with basket value by month."""
    return aggregate_by(
        _aggregate_by_purchase(sales, MONTH, ["total_fees", "total_basket_value"]),
        MONTH,
        avg_fees_percent_of_basket=percent(
            _sum_over_lines("total_fees"), _sum_over_lines("total_basket_value")
        ),
        avg_basket_value=_mean_over_lines("total_basket_value"),
        avg_fees=_mean_over_lines("total_fees"),
        purchase_count="count(*)",
        fees_percent_counted_once=percent("sum(total_fees)", "sum(total_basket_value)"),
    )


def revenue_by_month(sales: DataFrame) -> DataFrame:
    """Return monthly product revenue after discounts, purchase and customer counts, and revenue per purchase."""
    monthly_totals = aggregate_by(
        sales,
        MONTH,
        total_revenue="sum(line_item_value_after_discount)",
        total_purchases="count(DISTINCT purchase_key)",
        unique_customers="count(DISTINCT customer_key)",
    )
    return with_columns(
        monthly_totals,
        avg_revenue_per_purchase=quotient("total_revenue", "total_purchases"),
    )


def courier_costs_by_month(sales: DataFrame) -> DataFrame:
    """Return monthly courier fees as a total, an average and a percentage of basket value."""
    courier_costs = _sum_over_lines("courier_base_fee")
    return aggregate_by(
        _aggregate_by_purchase(
            sales, MONTH, ["courier_base_fee", "total_basket_value"]
        ),
        MONTH,
        total_courier_costs=courier_costs,
        total_purchases="count(*)",
        avg_courier_fee_per_purchase=_mean_over_lines("courier_base_fee"),
        courier_costs_as_pct_of_basket=percent(
            courier_costs, _sum_over_lines("total_basket_value")
        ),
        courier_costs_counted_once="sum(courier_base_fee)",
    )


def sales_by_period(sales: DataFrame) -> DataFrame:
    """Roll up revenue, units, purchases and customers by month, quarter and year, with a grand total.

    Line items are pre-aggregated by customer and month because the rollup expands each row to four levels. To
    keep purchase counts additive, only a purchase's first row in each period is counted at each level.
    """
    additive_measures = {
        "revenue": "sum(line_item_value_after_discount)",
        "items_sold": "sum(item_count)",
        "items_on_promo": sum_if("is_on_promotion", "item_count"),
    }
    period_cols = ["year", "quarter", "month"]
    period_exprs = {
        "month": "year * 12 + month",
        "quarter": "year * 4 + quarter",
        "year": "year",
        "all": "0",
    }
    purchase_window = (
        "OVER (PARTITION BY purchase_key ORDER BY year, month, customer_key)"
    )
    dated_sales = sales.filter("year IS NOT NULL").repartition("purchase_key")
    first_row_flags = {
        f"in_{level}": f"int(NOT lag({expr}) {purchase_window} <=> {expr})"
        for level, expr in period_exprs.items()
    }
    purchases = with_columns(
        aggregate_by(
            dated_sales,
            ["purchase_key", *period_cols, "customer_key"],
            **additive_measures,
        ),
        **first_row_flags,
    )
    customer_months = aggregate_by(
        purchases,
        [*period_cols, "customer_key"],
        **{m: f"sum({m})" for m in (*additive_measures, *first_row_flags)},
    )
    level_index = "bit_count(grouping_id())"
    period_totals = customer_months.rollup(*period_cols).agg(
        *(F.expr(f"sum({measure}) AS {measure}") for measure in additive_measures),
        F.expr(
            f"array({', '.join(f'sum({flag})' for flag in first_row_flags)})[{level_index}] AS purchases"
        ),
        F.expr("count(DISTINCT customer_key) AS customers"),
        F.expr(f"array{tuple(period_exprs)}[{level_index}] AS period_level"),
    )
    return project(
        period_totals.filter("purchases > 0"),
        "period_level",
        *period_cols,
        *additive_measures,
        "purchases",
        "customers",
    )


def category_consumption(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, units, products, purchases and customers by category and month, with monthly revenue share."""
    category_totals = aggregate_by(
        sales.filter("year IS NOT NULL"),
        ["item_category", "year", "month", "season"],
        revenue="sum(line_item_value_after_discount)",
        quantity_sold="sum(item_count)",
        product_count="count(DISTINCT item_key)",
        purchase_count="count(DISTINCT purchase_key)",
        customer_count="count(DISTINCT customer_key)",
    )
    return with_columns(
        category_totals,
        quantity_per_customer=quotient("quantity_sold", "customer_count"),
        revenue_share_pct=percent(
            "revenue", "sum(revenue) OVER (PARTITION BY year, month)"
        ),
    )


def promo_uplift(
    line_items: DataFrame,
    promotions: DataFrame,
    baseline_days: int = 28,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare daily unit sales in each promotion window with the preceding baseline, and total the discount cost.

    Line items are pre-aggregated by item and day, so each window joins to one row per day regardless of sales volume.
    """
    promo_cols = ["item_key", "promo_start_date", "promo_end_date"]
    promo_windows = with_columns(
        promotions.filter("item_key IS NOT NULL AND promo_start_date < promo_end_date")
        .selectExpr(*promo_cols)
        .distinct(),
        baseline_start=f"date_sub(promo_start_date, {baseline_days})",
    )
    daily_sales = aggregate_by(
        line_items,
        ["item_key", "order_date"],
        units="sum(item_count)",
        discount="sum(discount_amount)",
    )
    joined = interval_join(
        daily_sales,
        promo_windows,
        "item_key",
        "order_date",
        "baseline_start",
        "promo_end_date",
        build_range_join_grid(settings),
        "right",
    )
    in_promo = "order_date >= promo_start_date"
    totals = aggregate_by(
        joined,
        [*promo_cols, "datediff(promo_end_date, promo_start_date) AS promo_days"],
        promo_units=f"coalesce({sum_if(in_promo, 'units')}, 0)",
        baseline_units=f"coalesce({sum_if(f'NOT {in_promo}', 'units')}, 0)",
        discount_cost=f"coalesce({sum_if(in_promo, 'discount')}, 0)",
    )
    uplift = ratio("promo_units / promo_days", f"baseline_units / {baseline_days}")
    return with_columns(totals, uplift_ratio=f"IF(baseline_units > 0, {uplift}, NULL)")


def _aggregate_by_purchase(
    sales: DataFrame, group_cols: Sequence[str], header_cols: Sequence[str]
) -> DataFrame:
    """Aggregate by purchase and group: the line count, plus each header column's latest value, sum and count."""
    # The hash breaks ties. Packing the ordering into a single number avoids a sort-based aggregation.
    recency = f"unix_micros(time_order_received_utc) * {2**32}BD + hash({', '.join(header_cols)})"
    measures = {"lines": "count(*)"}
    for column in header_cols:
        measures[column] = f"max_by({column}, {recency})"
        measures |= {
            f"{column}_sum": f"sum({column})",
            f"{column}_count": f"count({column})",
        }
    return aggregate_by(sales, ["purchase_key", *group_cols], **measures)


def _sum_over_lines(column: str) -> str:
    return f"sum({column}_sum)"


def _mean_over_lines(column: str) -> str:
    return quotient(_sum_over_lines(column), f"sum({column}_count)")
