"""Entry points that build, load or repair a warehouse from a directory of raw feeds.

Incremental entry points run as backfills: they replay a schedule of runs over feeds that have already landed, and
each run sees only the data available as of its run time. If ``warehouse_dir`` is omitted, tables are written to a
new directory under ``spark.checkpoint.dir``.
"""

from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.times import parse_timestamp, utc_micros
from tillworks.models import facts
from tillworks.models import tables as t
from tillworks.models.pricing import VERSION_COLUMNS
from tillworks.operators.frames import project, union_by_name, cast_decimals_to_double
from tillworks.plans import corrections
from tillworks.plans.build import build_tables, get_control_totals, rebuild_table
from tillworks.plans.lineage import MODELS, Shop, select
from tillworks.sources import landing
from tillworks.sources.feeds import (
    ITEM_LOGS,
    MAIN_FEEDS,
    PURCHASE_LOGS,
    PURCHASE_UPDATES,
    Feed,
)
from tillworks.sources.folders import TemporaryFolder
from tillworks.sources.scratch import materialize, create_scratch_folder
from tillworks.sources.warehouse import Table

BACKFILL = ()


def upsert_purchase_updates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the staged purchase lines, upsert the updates feed and return the table with each row's merge action."""
    shop = Shop.writing(spark, data_dir, warehouse_dir)
    rebuild_table(shop, t.STAGED_LINES)
    merged = corrections.merge_purchase_updates(shop, shop[PURCHASE_UPDATES])
    return t.STAGED_LINES.present(merged, "courier_tip", "merge_action")


def load_deliveries(
    spark: SparkSession, delivery_dirs: Sequence[str], warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest CSV deliveries in order, rebuilding the staging tables after each, and return a profile of every column.

    Columns outside the declared schema are propagated to the landing and staging tables and flagged as ``is_new``.
    """
    shop = Shop.writing(spark, None, warehouse_dir)
    staging_tables = select(t.STANDARDIZED)
    for delivery_number, delivery_dir in enumerate(delivery_dirs, start=1):
        landing.land_delivery(shop.warehouse, delivery_dir, delivery_number)
        build_tables(shop, staging_tables)
    feed_by_table = {table: MODELS[table].inputs[0] for table in staging_tables} | {
        feed: feed for feed in MAIN_FEEDS
    }
    return landing.profile_columns(shop.warehouse, feed_by_table).drop("total_chars")


def restate_late_item_versions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    grace_period: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Build the line fact from on-time item changes, restate it with late-arriving ones and return the changed lines."""
    shop = Shop.writing(spark, data_dir, warehouse_dir)
    delay_micros = f"{utc_micros('landed_at')} - unix_micros({parse_timestamp('time_log_created_utc')})"
    item_logs = shop[ITEM_LOGS]
    is_late = f"({delay_micros} > {grace_period // timedelta(microseconds=1)}L)"
    build_tables(
        shop.using({ITEM_LOGS: item_logs.filter(f"{is_late} IS NOT TRUE")}),
        [t.STAGED_LINES, t.LINE_FACT],
    )
    return cast_decimals_to_double(
        corrections.restate_line_fact(shop, item_logs.filter(is_late))
    )


def _materialize_sources(
    shop: Shop, table: Table, scratch: TemporaryFolder
) -> dict[Table, DataFrame]:
    """Materialize the source data for incremental loads of ``table`` and the customer dimension.

    A single copy serves both, because it retains unpriced lines.
    """
    staged_lines = shop.compute(t.STAGED_LINES)
    if table is t.CUSTOMERS:
        return {t.STAGED_LINES: materialize(staged_lines, scratch)}
    lines = shop.using({t.STAGED_LINES: staged_lines}).compute(
        t.LINE_FACT, keep_unpriced=True
    )
    extra_columns = ["landed_at", "is_priced"]
    if MODELS[table].inputs[0] is t.PURCHASE_FACT:
        # A high-water mark on purchases can't be pushed down to their lines, so each run would re-aggregate all history.
        purchases = materialize(
            t.PURCHASE_FACT.conform(
                facts.purchases(lines, *extra_columns), *extra_columns
            ),
            scratch,
        )
        return {
            t.STAGED_LINES: purchases,
            t.PURCHASE_FACT: purchases.filter("is_priced"),
        }
    conformed_lines = t.LINE_FACT.conform(
        lines, *extra_columns, *VERSION_COLUMNS, "item_is_current"
    )
    lines = materialize(conformed_lines.drop("log_item_id"), scratch)
    return {t.STAGED_LINES: lines, t.LINE_FACT: lines.filter("is_priced")}


def _read_loaded_table(shop: Shop, table: Table) -> DataFrame:
    df = shop.warehouse.read(table)
    return table.present(df, *({"load_run"} & set(df.columns)))
