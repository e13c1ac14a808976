"""Customer reports. ``summary`` is the lifetime mart and ``history`` is the monthly mart with running totals."""

from datetime import date

from pyspark.sql import DataFrame

from tillworks.functions import labels
from tillworks.functions.numbers import mean, percent, rounded_mean
from tillworks.functions.times import date_literal
from tillworks.operators.frames import with_columns, project, aggregate_by


def promo_uptake_bands(summary: DataFrame) -> DataFrame:
    """Summarize customer count, revenue and discount savings by promotion usage band."""
    return aggregate_by(
        summary,
        [
            f"{labels.promo_usage_band('promotion_usage_percentage')} AS promo_usage_category"
        ],
        customer_count="count(*)",
        avg_promo_usage_pct=percent(
            "sum(purchases_with_promotions)", "sum(total_purchases)"
        ),
        avg_revenue=rounded_mean("total_revenue"),
        avg_purchases=rounded_mean("total_purchases"),
        avg_discount_savings_pct=rounded_mean("discount_savings_percentage"),
    )


def returning_customers(summary: DataFrame) -> DataFrame:
    """Summarize customer count, revenue, recency and repeat rate by frequency segment."""
    repeat_count_expr = "count_if(total_purchases > 1)"
    return aggregate_by(
        summary,
        ["customer_segment"],
        segment_order=labels.label_ordinal(
            "customer_segment", labels.FREQUENCY_SEGMENTS, first=0
        ),
        customer_count="count(*)",
        avg_purchases=rounded_mean("total_purchases"),
        avg_revenue=rounded_mean("total_revenue"),
        avg_days_since_last_purchase=rounded_mean("days_since_last_purchase"),
        repeat_customers=repeat_count_expr,
        repeat_customer_percentage=percent(repeat_count_expr, "count(*)"),
    )


def promo_hunters(summary: DataFrame, min_usage_percent: float = 20) -> DataFrame:
    """Return customers who use promotions in at least ``min_usage_percent`` percent of their purchases."""
    return project(
        summary.filter(f"promotion_usage_percentage >= {min_usage_percent}"),
        *"customer_key customer_segment total_purchases total_revenue promotion_usage_percentage".split(),
        *"items_on_promotion_percentage discount_savings_percentage".split(),
    )


def with_recency_as_of(summary: DataFrame, as_of_date: date | None) -> DataFrame:
    """Recompute ``days_since_last_purchase`` as of the given date, or keep the mart's values if it is None."""
    if as_of_date is None:
        return summary
    return with_columns(
        summary,
        days_since_last_purchase=f"datediff({date_literal(as_of_date)}, last_purchase_date)",
    )


def at_risk_customers(summary: DataFrame, idle_days: int = 30) -> DataFrame:
    """Return customers in the top value segment who haven't ordered for more than ``idle_days`` days."""
    high_value_customers = summary.filter(
        f"customer_value_segment = '{labels.VALUE_SEGMENTS[-1]}'"
    )
    return project(
        high_value_customers.filter(f"days_since_last_purchase > {idle_days}"),
        *"customer_key total_revenue days_since_last_purchase customer_lifetime_days".split(),
    )


def recency_bands(summary: DataFrame) -> DataFrame:
    """Count active, recent, inactive and churned customers, with their average revenue and purchases."""
    return aggregate_by(
        with_columns(
            summary, recency_category=labels.recency_band("days_since_last_purchase")
        ),
        ["recency_category"],
        band_order=labels.label_ordinal("recency_category", labels.RECENCY_BANDS),
        customer_count="count(*)",
        avg_revenue=mean("total_revenue"),
        avg_purchases=mean("total_purchases"),
    )


def cohort_retention(history: DataFrame) -> DataFrame:
    """Compute each cohort's monthly retention rate relative to its active customers in the first month."""
    group_keys = ["cohort_month_label", "year", "month", "months_since_first_purchase"]
    monthly_counts = aggregate_by(
        history, group_keys, active="count(*)", newcomers="count_if(is_first_month)"
    )
    with_cohort_size = project(
        monthly_counts,
        *group_keys,
        cohort_size="sum(newcomers) OVER (PARTITION BY cohort_month_label)",
        retained_customers="active",
    )
    return with_columns(
        with_cohort_size,
        retention_rate_pct=percent("retained_customers", "cohort_size"),
    )


def first_time_promo_customers(history: DataFrame) -> DataFrame:
    """Count new customers who bought only promoted items in their first month, and those who bought any."""
    promo_only_count_expr = "count_if(promotion_only_purchase_first_month)"
    return aggregate_by(
        history.filter("is_first_month"),
        [],
        first_time_customers="count(*)",
        promotion_only_customers=promo_only_count_expr,
        customers_with_promos="count_if(has_promotion_items_first_month)",
        avg_promo_usage_pct=rounded_mean("promotion_usage_percentage_first_month"),
        promotion_only_pct=percent(promo_only_count_expr, "count(*)"),
    )


def monthly_engagement(history: DataFrame, year: int = 2023) -> DataFrame:
    """Return monthly active customers for ``year``, with total and per-customer purchases and revenue."""
    return aggregate_by(
        history.filter(f"year = {year}"),
        ["year", "month"],
        active_customers="count(*)",
        total_purchases="sum(purchases_this_month)",
        avg_purchases_per_customer=rounded_mean("purchases_this_month"),
        total_revenue="sum(revenue_this_month)",
        avg_revenue_per_customer=rounded_mean("revenue_this_month"),
    )


def segment_transitions(history: DataFrame) -> DataFrame:
    """Count frequency segment transitions between each customer's consecutive active months."""
    customer_window = "OVER (PARTITION BY customer_key ORDER BY month_start_date)"
    transitions = project(
        history,
        "year",
        "month",
        from_segment=f"lag(customer_segment_at_end_of_month, 1, '{labels.FREQUENCY_SEGMENTS[0]}') {customer_window}",
        to_segment="customer_segment_at_end_of_month",
        months_between_visits=f"months_since_first_purchase - lag(months_since_first_purchase) {customer_window}",
    )
    return aggregate_by(
        transitions,
        ["year", "month", "from_segment", "to_segment"],
        customer_count="count(*)",
        returned_after_gap="count_if(months_between_visits > 1)",
    )
