"""The three customer marts.

Purchases are aggregated before any join or window by customer. This avoids skew from the shared guest account,
which is reduced to one row per month like any other customer.
"""

from pyspark.sql import DataFrame

from tillworks.functions import labels
from tillworks.functions.numbers import percent, quotient, rounded_mean
from tillworks.functions.times import months_apart
from tillworks.models.tables import CUSTOMER_ATTRIBUTES
from tillworks.operators.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillworks.settings import DEFAULTS, Settings

# Maps each lifetime total to the per-purchase expression that it sums.
LIFETIME_TOTALS = {
    "total_purchases": "1L",
    "purchases_with_promotions": "bigint(has_promotion_items)",
    "total_revenue": "total_order_value",
    "total_basket_value": "total_basket_value",
    "total_service_fees": "service_fee",
    "total_courier_fees": "courier_base_fee",
    "total_fees": "total_fees",
    "total_items_purchased": "total_items",
    "total_items_on_promotion": "items_on_promotion_count",
    "total_promotion_discounts": "promotion_discount_amount",
}

# Maps each running total to the monthly measure that it accumulates.
RUNNING_TOTALS = {
    "total_purchases_till_date": "purchases_this_month",
    "total_revenue_till_date": "revenue_this_month",
    "total_basket_value_till_date": "basket_value_this_month",
    "total_items_till_date": "items_purchased_this_month",
    "total_items_on_promotion_till_date": "items_on_promotion_this_month",
    "total_promotion_discount_till_date": "promotion_discount_this_month",
    "total_purchases_with_promotions_till_date": "purchases_with_promotions_this_month",
    "total_service_fees_till_date": "service_fees_this_month",
    "total_courier_fees_till_date": "courier_fees_this_month",
}

# Purchase fact columns required to compute monthly activity.
ACTIVITY_COLUMNS = """
    customer_key order_date total_order_value total_basket_value total_items unique_items items_on_promotion_count
    line_items_on_promotion promotion_discount_amount has_promotion_items service_fee courier_base_fee
""".split()


def customer_summary(
    purchases: DataFrame,
    customers: DataFrame,
    settings: Settings = DEFAULTS,
    stored: DataFrame | None = None,
) -> DataFrame:
    """``mart_customer_summary``: lifetime totals, promotion usage and segments of every customer.

    Given the ``stored`` mart, the purchases must be only the new ones: they are added to its totals, and
    everything else is derived from the sums.
    """
    amounts = project(purchases, "customer_key", **LIFETIME_TOTALS)
    if stored is not None:
        amounts = union_by_name([amounts, stored.selectExpr(*amounts.columns)])
    totals = aggregate_by(
        amounts,
        ["customer_key"],
        **{column: f"sum({column})" for column in LIFETIME_TOTALS},
    )
    customers_with_totals = with_columns(
        project(customers, "customer_key", *CUSTOMER_ATTRIBUTES).join(
            totals, "customer_key", "left"
        ),
        **{column: _coalesce_zero(column) for column in LIFETIME_TOTALS},
    )
    return with_columns(
        customers_with_totals,
        customer_lifetime_days="datediff(last_purchase_date, first_purchase_date)",
        customer_segment=labels.frequency_segment(
            "total_purchases", settings.frequency_limits
        ),
        customer_value_segment=labels.value_segment(
            "total_revenue", settings.value_limits
        ),
        avg_order_value=_coalesce_zero(quotient("total_revenue", "total_purchases")),
        avg_basket_value=_coalesce_zero(
            quotient("total_basket_value", "total_purchases")
        ),
        avg_items_per_order=_coalesce_zero(
            quotient("total_items_purchased", "total_purchases")
        ),
        avg_fees_as_percent_of_basket=_coalesce_zero(
            percent("total_fees", "total_basket_value")
        ),
        promotion_usage_percentage=percent(
            "purchases_with_promotions", "total_purchases"
        ),
        items_on_promotion_percentage=percent(
            "total_items_on_promotion", "total_items_purchased"
        ),
        discount_savings_percentage=percent(
            "total_promotion_discounts", "total_basket_value"
        ),
    )


def aggregate_monthly_activity(purchases: DataFrame, dates: DataFrame) -> DataFrame:
    """Aggregate purchases in the calendar range by customer and month. Each row depends only on its own month."""
    purchases_in_range = purchases.join(
        project(dates, order_date="date"), "order_date", "semi"
    )
    return aggregate_by(
        purchases_in_range.filter("customer_key IS NOT NULL"),
        ["customer_key", "trunc(order_date, 'MM') AS month_start_date"],
        purchases_this_month="count(*)",
        revenue_this_month="sum(total_order_value)",
        basket_value_this_month="sum(total_basket_value)",
        items_purchased_this_month="sum(total_items)",
        items_on_promotion_this_month="sum(items_on_promotion_count)",
        promotion_discount_this_month="sum(promotion_discount_amount)",
        purchases_with_promotions_this_month="count_if(has_promotion_items)",
        service_fees_this_month="sum(service_fee)",
        courier_fees_this_month="sum(courier_base_fee)",
        avg_order_value_this_month=rounded_mean("total_order_value"),
        avg_basket_value_this_month=rounded_mean("total_basket_value"),
        every_line_promoted="bool_and(line_items_on_promotion = unique_items)",
        any_line_promoted="bool_or(line_items_on_promotion > 0)",
    )


def with_cohorts(activity: DataFrame, customers: DataFrame) -> DataFrame:
    """Add cohort and first-month columns to monthly activity, dropping months before a customer's first purchase."""
    activity_with_tenure = with_columns(
        activity.join(
            project(customers, "customer_key", "first_purchase_date"), "customer_key"
        ),
        months_since_first_purchase=months_apart(
            "first_purchase_date", "month_start_date"
        ),
    )
    is_first_month = "months_since_first_purchase = 0"
    promotion_percent = percent(
        "items_on_promotion_this_month", "items_purchased_this_month"
    )
    return with_columns(
        activity_with_tenure.filter("months_since_first_purchase >= 0"),
        year="year(month_start_date)",
        month="month(month_start_date)",
        quarter="quarter(month_start_date)",
        month_end_date="last_day(month_start_date)",
        cohort_year="year(first_purchase_date)",
        cohort_month="month(first_purchase_date)",
        cohort_month_label="left(string(first_purchase_date), 7)",
        is_first_month=is_first_month,
        all_items_on_promotion_first_month=f"{is_first_month} AND every_line_promoted",
        has_promotion_items_first_month=f"{is_first_month} AND any_line_promoted",
        promotion_only_purchase_first_month=f"{is_first_month} AND every_line_promoted",
        promotion_usage_percentage_first_month=f"IF({is_first_month}, {promotion_percent}, NULL)",
    )


def monthly_metrics(
    purchases: DataFrame, customers: DataFrame, dates: DataFrame
) -> DataFrame:
    """Build ``mart_customer_monthly_metrics``: activity per customer and month, with cohort and first-month metrics."""
    return with_cohorts(aggregate_monthly_activity(purchases, dates), customers)


def monthly_summary(months: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build ``mart_customer_monthly_summary``: monthly metrics with running totals and the month-end segment."""
    cumulative_window = (
        "PARTITION BY customer_key ORDER BY month_start_date ROWS UNBOUNDED PRECEDING"
    )
    running_totals = with_columns(
        months,
        **{
            column: f"sum({measure}) OVER ({cumulative_window})"
            for column, measure in RUNNING_TOTALS.items()
        },
    )
    return with_columns(
        running_totals,
        promotion_usage_percentage_till_date=percent(
            "total_purchases_with_promotions_till_date", "total_purchases_till_date"
        ),
        items_on_promotion_percentage_till_date=percent(
            "total_items_on_promotion_till_date", "total_items_till_date"
        ),
        discount_savings_percentage_till_date=percent(
            "total_promotion_discount_till_date", "total_basket_value_till_date"
        ),
        customer_segment_at_end_of_month=labels.frequency_segment(
            "total_purchases_till_date", settings.frequency_limits
        ),
    )


def _coalesce_zero(expr: str) -> str:
    return f"coalesce({expr}, 0)"
