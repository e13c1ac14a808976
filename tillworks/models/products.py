"""The product mart: monthly metrics, growth and market position of every product within its category."""

from pyspark.sql import DataFrame

from tillworks.functions import labels
from tillworks.functions.numbers import growth, percent, quotient, sum_if
from tillworks.models.tables import (
    LINE_AMOUNT_COLUMNS,
    PRODUCT_METRICS,
    PRODUCT_MONTH_KEY,
)
from tillworks.operators.frames import with_columns, union_by_name, aggregate_by
from tillworks.operators.joins import join_null_safe
from tillworks.operators.ranking import with_percent_rank
from tillworks.sources.scratch import materialize

CATEGORY_MONTH = ("item_category", "year", "month")

# Sales mart columns required to build the product mart.
SALES_COLUMNS = """
    item_category item_key year month item_name_en brand_name customer_key time_order_received_utc item_count
    is_on_promotion product_price_incl_vat
""".split() + LINE_AMOUNT_COLUMNS

_SUMS = {
    "revenue": "sum(line_item_value_after_discount)",
    "revenue_before_discount": "sum(line_item_value_before_discount)",
    "total_discount_amount": "sum(discount_amount)",
    "quantity_sold": "sum(item_count)",
    # A purchase has one line per item, so the row count equals the purchase count.
    "purchase_count": "count(*)",
    "quantity_on_promotion": sum_if("is_on_promotion", "item_count"),
    "revenue_on_promotion": sum_if("is_on_promotion", "line_item_value_after_discount"),
    "purchases_with_promotion": "count_if(is_on_promotion)",
    "price_sum": "sum(unit_price_at_purchase)",
    "prices": "count(unit_price_at_purchase)",
    "base_price_sum": "sum(product_price_incl_vat)",
    "base_prices": "count(product_price_incl_vat)",
}


def aggregate_monthly_metrics(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, quantity, distinct customers, promotion shares and prices by category, product and month.

    Name and brand come from the month's latest order, so a renamed product still has one row for the month.

    ``sales`` is scanned twice: in a single pass, the distinct count would shuffle every partial sum once per
    customer. Lines are pre-aggregated by name before the latest is selected, since aggregating strings needs a sort.
    """
    dated_sales = sales.filter("year IS NOT NULL")
    metrics_by_name = aggregate_by(
        dated_sales,
        [*PRODUCT_MONTH_KEY, "item_name_en", "brand_name"],
        last_order="max(time_order_received_utc)",
        min_price="min(unit_price_at_purchase)",
        max_price="max(unit_price_at_purchase)",
        **_SUMS,
    )
    customer_counts = aggregate_by(
        dated_sales, PRODUCT_MONTH_KEY, customer_count="count(DISTINCT customer_key)"
    )
    monthly_metrics = aggregate_by(
        union_by_name([metrics_by_name, customer_counts]),
        ["item_key", *CATEGORY_MONTH],
        naming="max_by(struct(item_name_en, brand_name), last_order)",
        min_price="min(min_price)",
        max_price="max(max_price)",
        **{metric: f"sum({metric})" for metric in (*_SUMS, "customer_count")},
    )
    month_start = "make_date(year, month, 1)"
    return with_columns(
        monthly_metrics,
        item_name_en="naming.item_name_en",
        brand_name="naming.brand_name",
        quarter=f"quarter({month_start})",
        month_name=f"date_format({month_start}, 'MMMM')",
        season=labels.season("month"),
        avg_price=quotient("price_sum", "prices"),
        avg_base_price=quotient("base_price_sum", "base_prices"),
        discount_percentage=percent("total_discount_amount", "revenue_before_discount"),
        avg_quantity_per_purchase=quotient("quantity_sold", "purchase_count"),
        revenue_per_unit=quotient("revenue", "quantity_sold"),
        revenue_per_customer=quotient("revenue", "customer_count"),
        promotion_quantity_percentage=percent("quantity_on_promotion", "quantity_sold"),
        promotion_revenue_percentage=percent("revenue_on_promotion", "revenue"),
        promotion_purchase_percentage=percent(
            "purchases_with_promotion", "purchase_count"
        ),
    ).selectExpr(*PRODUCT_METRICS)


def with_historical_metrics(metrics: DataFrame) -> DataFrame:
    """Add previous-month values, month-over-month growth, and running totals and averages for each product.

    The previous month is the last one with sales, and averages cover only months with sales.
    ``customer_count_till_date`` sums the monthly distinct counts, so a returning customer counts once per month.
    """
    window_spec = "PARTITION BY item_category, item_key ORDER BY year, month"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    history = with_columns(
        metrics,
        revenue_previous_month=f"lag(revenue) OVER ({window_spec})",
        quantity_previous_month=f"lag(quantity_sold) OVER ({window_spec})",
        customer_count_previous_month=f"lag(customer_count) OVER ({window_spec})",
        revenue_till_date=f"sum(revenue) {running_window}",
        quantity_till_date=f"sum(quantity_sold) {running_window}",
        customer_count_till_date=f"sum(customer_count) {running_window}",
        avg_monthly_revenue_till_date=quotient(
            f"sum(revenue) {running_window}", f"count(revenue) {running_window}"
        ),
        avg_monthly_quantity_till_date=quotient(
            f"sum(quantity_sold) {running_window}",
            f"count(quantity_sold) {running_window}",
        ),
    )
    return with_columns(
        history,
        revenue_growth_mom_pct=growth("revenue", "revenue_previous_month"),
        quantity_growth_mom_pct=growth("quantity_sold", "quantity_previous_month"),
        customer_growth_mom_pct=growth(
            "customer_count", "customer_count_previous_month"
        ),
    )


def with_market_position(metrics: DataFrame) -> DataFrame:
    """Add historical metrics and each product's market share, rank and performance within its category and month.

    Categories are skewed (one can hold a third of all products), so totals and ranks are aggregated and joined
    back instead of windowed. Category growth covers only the products sold in that month. The product history is
    materialized eagerly.
    """
    history = materialize(with_historical_metrics(metrics))
    category_totals = aggregate_by(
        history,
        CATEGORY_MONTH,
        category_revenue="sum(revenue)",
        category_total_growth_pct=growth("sum(revenue)", "sum(revenue_previous_month)"),
    )
    ranked_products = with_percent_rank(
        history, CATEGORY_MONTH, "revenue", "revenue_percentile"
    )
    growth_columns = ("revenue_growth_mom_pct", "category_total_growth_pct")
    return with_columns(
        join_null_safe(ranked_products, category_totals, CATEGORY_MONTH, "inner"),
        market_share_pct=percent("revenue", "category_revenue"),
        growth_trend=_label_if_comparable(labels.growth_trend(*growth_columns)),
        performance_category=_label_if_comparable(
            labels.performance_class(
                *growth_columns, "revenue_percentile", "purchase_count"
            )
        ),
    )


def product_performance(sales: DataFrame) -> DataFrame:
    """Build ``mart_category_product_performance``."""
    return with_market_position(aggregate_monthly_metrics(sales))


def _label_if_comparable(label: str) -> str:
    return (
        f"CASE WHEN revenue_previous_month IS NULL THEN '{labels.NEW}' "
        f"WHEN category_total_growth_pct IS NOT NULL THEN {label} END"
    )
