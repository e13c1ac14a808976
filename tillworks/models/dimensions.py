"""The four dimension tables: item history, promotions, customers and the calendar."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions import labels
from tillworks.functions.times import date_literal
from tillworks.operators.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillworks.operators.intervals import add_validity_intervals
from tillworks.settings import DEFAULTS, Settings


def item_history(staged_items: DataFrame) -> DataFrame:
    """Build ``dim_items`` (SCD Type 2): each logged change is a version, valid until the item's next change."""
    valid_changes = staged_items.filter(
        "item_key IS NOT NULL AND time_log_created_utc IS NOT NULL"
    )
    return add_validity_intervals(
        valid_changes, "item_key", "time_log_created_utc", tiebreak="log_item_id"
    )


def promotions(staged_promos: DataFrame) -> DataFrame:
    """Build ``dim_promotions``. Despite its name, ``promo_end_date_exclusive`` is the last day the discount applies."""
    return with_columns(
        staged_promos, promo_end_date_exclusive="date_sub(promo_end_date, 1)"
    )


def customers(
    staged_lines: DataFrame,
    settings: Settings = DEFAULTS,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Build ``dim_customers``: each customer's first and last order date, including unpriced orders.

    For an incremental load, pass the existing dimension as ``stored``. Only new lines are then needed, and the
    ``days_since_*`` columns are recomputed for all customers.
    """
    date_ranges = project(
        staged_lines.filter("customer_key IS NOT NULL AND order_date IS NOT NULL"),
        "customer_key",
        first_purchase_date="order_date",
        last_purchase_date="order_date",
    )
    if stored is not None:
        date_ranges = union_by_name(
            [date_ranges, stored.selectExpr(*date_ranges.columns)]
        )
    as_of_date = date_literal(settings.as_of_date)
    return aggregate_by(
        date_ranges,
        ["customer_key"],
        first_purchase_date="min(first_purchase_date)",
        last_purchase_date="max(last_purchase_date)",
        customer_since_date="min(first_purchase_date)",
        days_since_first_purchase=f"datediff({as_of_date}, min(first_purchase_date))",
        days_since_last_purchase=f"datediff({as_of_date}, max(last_purchase_date))",
    )


def calendar(spark: SparkSession, settings: Settings = DEFAULTS) -> DataFrame:
    """Build ``dim_dates``: one row per calendar day. Weeks are ISO weeks, and Sunday is weekday 0."""
    num_days = (settings.calendar_end - settings.calendar_start).days + 1
    dates = project(
        spark.range(num_days, numPartitions=1),
        date=f"date_add({date_literal(settings.calendar_start)}, int(id))",
    )
    return with_columns(
        dates,
        year="year(date)",
        quarter="quarter(date)",
        month="month(date)",
        week="weekofyear(date)",
        day_of_week="dayofweek(date) - 1",
        day_of_month="dayofmonth(date)",
        day_of_year="dayofyear(date)",
        is_weekend="weekday(date) >= 5",
        season=labels.season("month(date)"),
        month_name="date_format(date, 'MMMM')",
        day_name="date_format(date, 'EEEE')",
    )
