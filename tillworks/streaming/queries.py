"""Entry points that backfill a streaming job from a directory of raw feeds and return its target table.

If ``warehouse_dir`` is omitted, tables and checkpoints are written to a new directory under ``spark.checkpoint.dir``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillworks.models.tables import PRODUCT_MONTH_KEY
from tillworks.plans.lineage import Shop
from tillworks.sources.feeds import read_feed
from tillworks.streaming import items, monitors, purchases
from tillworks.streaming.runner import StreamJob

_PRODUCT_PERFORMANCE_COLUMNS = """
    revenue quantity_sold purchase_count revenue_till_date revenue_growth_mom_pct category_total_growth_pct
    market_share_pct revenue_percentile growth_trend performance_category
""".split()


def stream_line_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill and return the line fact table, pricing purchases as they arrive."""
    return _backfill(purchases.line_facts, spark, data_dir, warehouse_dir)


def stream_item_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill and return the SCD Type 2 item history, updating it as changes arrive."""
    return _backfill(items.item_history, spark, data_dir, warehouse_dir)


def stream_customer_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill and return each customer's order count, spend and first and last order times."""
    return _backfill(purchases.customer_totals, spark, data_dir, warehouse_dir)


def stream_customer_months(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill and return the monthly customer mart with running totals, recomputing months affected by late data."""
    return _backfill(purchases.customer_months, spark, data_dir, warehouse_dir)


def stream_product_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill and return each product's monthly growth, rank and performance category."""
    mart_df = _backfill(purchases.product_performance, spark, data_dir, warehouse_dir)
    return mart_df.selectExpr(*PRODUCT_MONTH_KEY, *_PRODUCT_PERFORMANCE_COLUMNS)


def stream_hourly_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill and return the order counts for all finalized hourly windows."""
    return _backfill(monitors.hourly_orders, spark, data_dir, warehouse_dir)


def stream_feed_quality(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill and return daily volume, lateness and invalid row counts for the purchase feed."""
    return _backfill(monitors.feed_quality, spark, data_dir, warehouse_dir)


def _backfill(
    job_factory: Callable[[Shop], StreamJob],
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
) -> DataFrame:
    shop = Shop.writing(spark, data_dir, warehouse_dir)
    job = job_factory(shop)
    return job.backfill(read_feed(spark, data_dir, job.feed))
