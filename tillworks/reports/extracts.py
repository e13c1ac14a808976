"""Aggregated extracts for the dashboards."""

from pyspark.sql import DataFrame

from tillworks.functions.numbers import mean, ratio
from tillworks.operators.frames import aggregate_by
from tillworks.operators.ranking import top_n


def basket_composition(baskets: DataFrame, limit: int = 10) -> DataFrame:
    """Return the best-selling multi-item baskets, grouped by item names."""
    multi_item = baskets.filter("unique_items >= 2 AND item_names_list IS NOT NULL")
    return top_n(
        aggregate_by(multi_item, ["item_names_list"], sales="count(*)"),
        limit,
        by="sales",
        ties=["item_names_list"],
    )


def category_health(performance: DataFrame) -> DataFrame:
    """Aggregate revenue, units, realized price and revenue-weighted growth by month, category and performance class."""
    return aggregate_by(
        performance,
        ["year", "month", "season", "item_category", "performance_category"],
        product_count="count(*)",
        total_revenue="sum(revenue)",
        total_units_sold="sum(quantity_sold)",
        avg_realized_price=ratio("sum(revenue)", "sum(quantity_sold)"),
        weighted_avg_growth_pct=ratio(
            "sum(revenue_growth_mom_pct * revenue)", "sum(revenue)"
        ),
    )


def customer_analysis(history: DataFrame) -> DataFrame:
    """Aggregate active customers, revenue, orders and promotion usage by month, cohort and segment."""
    return aggregate_by(
        history,
        """
        year month month_start_date cohort_month_label months_since_first_purchase
        customer_segment_at_end_of_month is_first_month
        """.split(),
        active_customers="count(*)",
        total_revenue="sum(revenue_this_month)",
        total_orders="sum(purchases_this_month)",
        count_promo_only_new_customers="count_if(promotion_only_purchase_first_month)",
        avg_promo_reliance=mean("promotion_usage_percentage_till_date"),
    )
