"""Streaming volume and data quality metrics for the purchase feed."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tillworks.functions.times import parse_timestamp, utc_micros
from tillworks.models.staging import parse_baskets
from tillworks.operators.frames import with_columns, project, aggregate_by
from tillworks.plans.lineage import Shop
from tillworks.plans.statistics import MONITORING
from tillworks.sources.feeds import PURCHASE_LOGS
from tillworks.sources.warehouse import Table
from tillworks.streaming.runner import StreamJob

ALLOWED_LATENESS = timedelta(hours=24)

HOURLY_ORDERS = Table(
    "hourly_orders", MONITORING, ["hour_start", "order_count"], key=["hour_start"]
)

FEED_QUALITY = Table(
    "purchase_feed_quality",
    MONITORING,
    "landed_date row_count unreadable_times late_rows null_customers unusable_baskets max_delay_seconds".split(),
    key=["landed_date"],
)


def count_orders_per_hour(
    feed_df: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Count deduplicated orders per UTC hour. State is evicted once the watermark passes the end of the window."""
    orders_df = (
        project(
            feed_df,
            "purchase_key",
            order_time=parse_timestamp("time_order_received_utc"),
        )
        .filter("order_time IS NOT NULL")
        .withWatermark(
            "order_time",
            f"{allowed_lateness // timedelta(milliseconds=1)} milliseconds",
        )
        .dropDuplicates()
    )
    hourly_df = aggregate_by(
        orders_df, ["window(order_time, '1 hour') AS hour"], order_count="count(*)"
    )
    return project(hourly_df, "hour.start AS hour_start", "order_count")


def compute_feed_quality(
    feed_df: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Compute volume, lateness and invalid row counts per landing date. All rows count, including duplicates."""
    delay_micros = f"{utc_micros('landed_at')} - unix_micros({parse_timestamp('time_order_received_utc')})"
    return aggregate_by(
        with_columns(parse_baskets(feed_df), delay=delay_micros),
        ["date(landed_at) AS landed_date"],
        row_count="count(*)",
        unreadable_times="count_if(delay IS NULL)",
        late_rows=f"count_if(delay > {allowed_lateness // timedelta(microseconds=1)}L)",
        null_customers="count_if(customer_key IS NULL)",
        unusable_baskets="count_if(coalesce(array_size(entries), 0) = 0)",
        max_delay_seconds="bigint(floor(max(delay) * 0.000001))",
    )


def hourly_orders(
    shop: Shop, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> StreamJob:
    """Build a job that writes each hour's order count once, after the watermark passes it. Later rows are dropped."""
    return StreamJob(
        shop.warehouse,
        HOURLY_ORDERS,
        PURCHASE_LOGS,
        track=lambda feed_df: count_orders_per_hour(feed_df, allowed_lateness),
        apply=lambda hourly_df: shop.warehouse.upsert(HOURLY_ORDERS, hourly_df),
        output_mode="append",
    )


def feed_quality(
    shop: Shop, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> StreamJob:
    """Build a job that maintains daily feed metrics. The table has just one row per day, so it is fully overwritten."""
    return StreamJob(
        shop.warehouse,
        FEED_QUALITY,
        PURCHASE_LOGS,
        track=lambda feed_df: compute_feed_quality(feed_df, allowed_lateness),
        apply=lambda daily_df: shop.warehouse.replace(FEED_QUALITY, daily_df),
        output_mode="complete",
    )
