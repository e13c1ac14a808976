"""Entry points for data tests and audits. ``data_dir`` is a raw feed directory or an ingested and built warehouse."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.models import tables as t
from tillworks.operators.frames import cast_decimals_to_double
from tillworks.plans.build import build_tables, materialize_tables
from tillworks.plans.lineage import Shop, select, with_upstream
from tillworks.quality import audits
from tillworks.sources.feeds import ITEM_LOGS, PURCHASE_LOGS
from tillworks.sources.warehouse import Table


def duplicate_item_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile duplicate raw log IDs by how their prices differ."""
    return cast_decimals_to_double(
        audits.profile_duplicates(Shop.reading(spark, data_dir)[ITEM_LOGS])
    )


def missing_brand_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item versions without a brand, with a suggested brand based on the item name prefix."""
    return audits.suggest_missing_brands(Shop.reading(spark, data_dir)[t.STAGED_ITEMS])


def dropped_lines_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged lines dropped from the facts and monthly marts, by reason."""
    return audits.audit_dropped_lines(
        *Shop.reading(spark, data_dir).read(t.STAGED_LINES, t.ITEMS, t.DATES)
    )


def promo_overlap_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matching promotions for each purchase line that matches more than one."""
    return audits.find_promo_overlaps(
        *Shop.reading(spark, data_dir).read(t.STAGED_LINES, t.STAGED_PROMOS)
    )


def promotion_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each promotion was ever applied to a line and, if not, why."""
    return audits.classify_promotion_outcomes(
        *Shop.reading(spark, data_dir).read(t.SALES, t.ITEMS, t.STAGED_PROMOS)
    )


def basket_value_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose logged basket value doesn't reconcile with catalog prices and promotions."""
    return cast_decimals_to_double(
        audits.find_basket_mismatches(
            *Shop.reading(spark, data_dir).read(t.STAGED_LINES, t.LINE_FACT)
        )
    )


def oversized_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed values that overflow the table column types: amounts >= 10^26 and counts >= 10^18."""
    return audits.find_oversized_numbers(
        *Shop.reading(spark, data_dir).read(PURCHASE_LOGS, ITEM_LOGS)
    )
