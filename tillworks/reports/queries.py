"""Entry points for the reports.

``data_dir`` is either a built warehouse, in which case a report only scans its mart, or a raw feed directory, in
which case the required parts of the mart are computed on demand. Summaries and top-N reports are sorted for
display; results that scale with the number of customers or products are unsorted. If ``as_of_date`` is omitted,
recency is relative to the as-of date that the customer mart was built with.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.labels import (
    DISTANCE_CLASSES,
    PROMO_USAGE_BANDS,
    label_ordinal,
)
from tillworks.models import tables as t
from tillworks.operators.frames import sort_nulls_last, cast_decimals_to_double
from tillworks.plans.build import materialize_tables
from tillworks.plans.lineage import Shop
from tillworks.reports import (
    baskets,
    customers,
    extracts,
    histories,
    products,
    sales,
    sketches,
)
from tillworks.sources.csv_files import publish_extract
from tillworks.sources.scratch import new_scratch_path
from tillworks.sources.warehouse import Table

_BY_MONTH = ("year", "month")

MONTH_STARTS = tuple(date(2023 + month // 12, month % 12 + 1, 1) for month in range(18))


def area_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delivery area: purchases, distance and revenue by delivery distance class."""
    report = sales.area_served(_get_mart(spark, data_dir, t.SALES))
    return _format_report(
        report, label_ordinal("delivery_distance_category", DISTANCE_CLASSES)
    )


def top_items_sold(
    spark: SparkSession, data_dir: str, since: date = sales.REPORT_START
) -> DataFrame:
    """Return the 20 best-selling products since the given date, with the range of prices paid."""
    return cast_decimals_to_double(
        sales.top_items_sold(
            Shop.reading(spark, data_dir).recent(t.SALES, since), since
        )
    )


def item_price_and_quantity(
    spark: SparkSession, data_dir: str, since: date = sales.REPORT_START
) -> DataFrame:
    """Return the average price paid and quantity sold since the given date, for all products."""
    return cast_decimals_to_double(
        sales.item_price_and_quantity(
            Shop.reading(spark, data_dir).recent(t.SALES, since), since
        )
    )


def promo_items_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, lines and purchases on promotion by month."""
    return _format_report(
        sales.promo_items_by_month(_get_mart(spark, data_dir, t.SALES)), *_BY_MONTH
    )


def promo_items_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold on promotion and their discount cost by quarter."""
    return _format_report(
        sales.promo_items_by_quarter(_get_mart(spark, data_dir, t.SALES)),
        "year",
        "quarter",
    )


def fees_vs_basket_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare service and courier fees with basket value by month."""
    return _format_report(
        sales.fees_vs_basket_by_month(_get_mart(spark, data_dir, t.SALES)), *_BY_MONTH
    )


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product revenue, purchases and customers by month."""
    return _format_report(
        sales.revenue_by_month(_get_mart(spark, data_dir, t.SALES)), *_BY_MONTH
    )


def courier_costs_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return courier costs by month."""
    return _format_report(
        sales.courier_costs_by_month(_get_mart(spark, data_dir, t.SALES)), *_BY_MONTH
    )


def sales_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, units and buyers by month, quarter and year, with a grand total."""
    return _format_report(
        sales.sales_by_period(_get_mart(spark, data_dir, t.SALES)),
        "year",
        "quarter",
        "month",
    )


def category_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer purchasing by category and month."""
    return _format_report(
        sales.category_consumption(_get_mart(spark, data_dir, t.SALES)),
        *_BY_MONTH,
        "-revenue"
    )


def promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily unit sales in each promotion window with the preceding four weeks."""
    return cast_decimals_to_double(
        sales.promo_uplift(
            *Shop.reading(spark, data_dir).read(t.LINE_FACT, t.PROMOTIONS)
        )
    )


def promo_uptake_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer count and customer value by promotion usage band."""
    report = customers.promo_uptake_bands(
        _get_mart(spark, data_dir, t.CUSTOMER_SUMMARY)
    )
    return _format_report(
        report, label_ordinal("promo_usage_category", PROMO_USAGE_BANDS)
    )


def returning_customers(
    spark: SparkSession, data_dir: str, as_of_date: date | None = None
) -> DataFrame:
    """Return repeat purchase metrics by frequency segment."""
    return _format_report(
        customers.returning_customers(
            _get_customer_summary(spark, data_dir, as_of_date)
        ),
        "segment_order",
    )


def promo_hunters(
    spark: SparkSession, data_dir: str, min_usage_percent: float = 20
) -> DataFrame:
    """Return customers who use promotions in at least ``min_usage_percent`` percent of their purchases."""
    return cast_decimals_to_double(
        customers.promo_hunters(
            _get_mart(spark, data_dir, t.CUSTOMER_SUMMARY), min_usage_percent
        )
    )


def at_risk_customers(
    spark: SparkSession,
    data_dir: str,
    as_of_date: date | None = None,
    idle_days: int = 30,
) -> DataFrame:
    """Return customers in the top value segment who haven't ordered for more than ``idle_days`` days."""
    return cast_decimals_to_double(
        customers.at_risk_customers(
            _get_customer_summary(spark, data_dir, as_of_date), idle_days
        )
    )


def recency_bands(
    spark: SparkSession, data_dir: str, as_of_date: date | None = None
) -> DataFrame:
    """Summarize customers by recency band: active, recent, inactive and churned."""
    return _format_report(
        customers.recency_bands(_get_customer_summary(spark, data_dir, as_of_date)),
        "band_order",
    )


def customer_status_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of_dates: Sequence[date] | None = MONTH_STARTS,
    idle_days: int = 30,
) -> DataFrame:
    """Return each customer's recency, value and churn risk per as-of date, or for today if ``as_of_dates`` is None.

    All dates are computed from the same materialized snapshot of the tables.
    """
    shop = materialize_tables(
        Shop.reading(spark, data_dir), t.STAGED_LINES, t.PURCHASE_FACT
    )
    dates = [date.today()] if as_of_dates is None else as_of_dates
    return cast_decimals_to_double(
        histories.customer_status(
            *shop.read(t.STAGED_LINES, t.PURCHASE_FACT), dates, idle_days
        )
    )


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity period, price change and sales for each catalog price."""
    shop = materialize_tables(Shop.reading(spark, data_dir), t.ITEMS)
    return cast_decimals_to_double(
        histories.price_history(*shop.read(t.ITEMS, t.LINE_FACT))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for each first-purchase cohort."""
    report = customers.cohort_retention(_get_mart(spark, data_dir, t.CUSTOMER_HISTORY))
    return _format_report(report, "cohort_month_label", *_BY_MONTH)


def first_time_promo_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new customers who used promotions in their first month."""
    return cast_decimals_to_double(
        customers.first_time_promo_customers(
            _get_mart(spark, data_dir, t.CUSTOMER_HISTORY)
        )
    )


def monthly_engagement(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Return monthly active customers, purchases and revenue for ``year``."""
    history = Shop.reading(spark, data_dir).recent(
        t.CUSTOMER_HISTORY, date(year, 1, 1), date(year, 12, 31)
    )
    return _format_report(customers.monthly_engagement(history, year), *_BY_MONTH)


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between frequency segments by month."""
    report = customers.segment_transitions(
        _get_mart(spark, data_dir, t.CUSTOMER_HISTORY)
    )
    return _format_report(report, *_BY_MONTH, "-customer_count")


def common_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent item combinations."""
    return cast_decimals_to_double(
        baskets.common_baskets(_get_mart(spark, data_dir, t.BASKETS))
    )


def basket_composition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize purchases by basket size and category diversity."""
    return _format_report(
        baskets.composition_matrix(_get_mart(spark, data_dir, t.BASKETS)),
        "-purchase_count",
    )


def repeated_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 item combinations most often repurchased by the same customer."""
    return cast_decimals_to_double(
        baskets.repeated_baskets(_get_mart(spark, data_dir, t.BASKETS))
    )


def star_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 star product-months by cumulative revenue."""
    return cast_decimals_to_double(
        products.star_products(_get_mart(spark, data_dir, t.PRODUCT_PERFORMANCE))
    )


def underperforming_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize underperforming products by category."""
    report = products.underperforming_categories(
        _get_mart(spark, data_dir, t.PRODUCT_PERFORMANCE)
    )
    return _format_report(report, "-total_revenue")


def rising_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 fastest-growing low-revenue products that outperform their category."""
    return cast_decimals_to_double(
        products.rising_trends(_get_mart(spark, data_dir, t.PRODUCT_PERFORMANCE))
    )


def accelerating_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 accelerating products by month-over-month revenue growth."""
    return cast_decimals_to_double(
        products.accelerating_products(
            _get_mart(spark, data_dir, t.PRODUCT_PERFORMANCE)
        )
    )


def anchors_losing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top sellers whose growth is well below their category's."""
    return cast_decimals_to_double(
        products.top_sellers_losing_share(
            _get_mart(spark, data_dir, t.PRODUCT_PERFORMANCE)
        )
    )


def approx_segment_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of purchases and revenue, for recalibrating the segment thresholds."""
    return cast_decimals_to_double(
        sketches.segment_thresholds(_get_mart(spark, data_dir, t.CUSTOMER_SUMMARY))
    )


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate monthly and cumulative distinct buyer counts by category."""
    return cast_decimals_to_double(
        sketches.category_reach(_get_mart(spark, data_dir, t.SALES))
    )


def approx_frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's most frequent item combinations, with approximate counts."""
    return cast_decimals_to_double(
        sketches.frequent_baskets(_get_mart(spark, data_dir, t.BASKETS))
    )


def export_basket_composition(
    spark: SparkSession, data_dir: str, extract_dir: str | None = None
) -> DataFrame:
    """Export the 10 best-selling multi-item baskets as CSV and return the extract."""
    return _export(
        extracts.basket_composition(_get_mart(spark, data_dir, t.BASKETS)), extract_dir
    )


def export_category_health(
    spark: SparkSession, data_dir: str, extract_dir: str | None = None
) -> DataFrame:
    """Export revenue and growth per month, category and performance class as CSV and return the extract."""
    return _export(
        extracts.category_health(_get_mart(spark, data_dir, t.PRODUCT_PERFORMANCE)),
        extract_dir,
    )


def export_customer_analysis(
    spark: SparkSession, data_dir: str, extract_dir: str | None = None
) -> DataFrame:
    """Export customers, revenue and orders per month, cohort and segment as CSV and return the extract."""
    return _export(
        extracts.customer_analysis(_get_mart(spark, data_dir, t.CUSTOMER_HISTORY)),
        extract_dir,
    )


def _get_mart(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return Shop.reading(spark, data_dir)[table]


def _get_customer_summary(
    spark: SparkSession, data_dir: str, as_of_date: date | None
) -> DataFrame:
    return customers.with_recency_as_of(
        _get_mart(spark, data_dir, t.CUSTOMER_SUMMARY), as_of_date
    )


def _format_report(report: DataFrame, *sort_keys: str) -> DataFrame:
    return sort_nulls_last(cast_decimals_to_double(report), *sort_keys)


def _export(rows: DataFrame, extract_dir: str | None) -> DataFrame:
    return publish_extract(
        cast_decimals_to_double(rows),
        extract_dir or new_scratch_path(rows.sparkSession),
    )
