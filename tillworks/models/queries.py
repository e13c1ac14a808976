"""Entry points that build one table from a directory of raw feeds, write it and return the stored result.

Upstream tables are read from the warehouse if present, and are otherwise computed on demand. Without
``warehouse_dir``, the table is written to a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.models import products
from tillworks.models import tables as t
from tillworks.operators.frames import cast_decimals_to_double
from tillworks.plans.build import materialize_tables, rebuild_table
from tillworks.plans.lineage import Shop
from tillworks.sources.warehouse import Table


def stg_item_logs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the item change log with parsed payloads, English names and net prices, deduplicated by log ID."""
    return _rebuild_table(spark, data_dir, warehouse_dir, t.STAGED_ITEMS)


def stg_promos(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the promotion feed with parsed dates and integer percentages."""
    return _rebuild_table(spark, data_dir, warehouse_dir, t.STAGED_PROMOS)


def stg_purchase_logs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the latest record of each purchase, exploded to one line per basket item."""
    return _rebuild_table(spark, data_dir, warehouse_dir, t.STAGED_LINES)


def dim_items(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the item dimension (SCD Type 2): one row per item version, with its validity interval."""
    return _rebuild_table(spark, data_dir, warehouse_dir, t.ITEMS)


def dim_promotions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the promotion dimension, including each promotion's last valid date."""
    return _rebuild_table(spark, data_dir, warehouse_dir, t.PROMOTIONS)


def dim_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the customer dimension: first and last purchase dates, and the days since each."""
    return _rebuild_table(spark, data_dir, warehouse_dir, t.CUSTOMERS)


def fact_purchase_line_items(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the line item fact table, priced with the item version and promotion in effect at order time."""
    return _rebuild_table(spark, data_dir, warehouse_dir, t.LINE_FACT)


def fact_purchases(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the purchase fact table: order value, fees and promotion metrics for each purchase with priced lines."""
    return _rebuild_table(spark, data_dir, warehouse_dir, t.PURCHASE_FACT)


def mart_sales_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the sales mart: priced lines enriched with item, customer, calendar and promotion attributes."""
    return _rebuild_table(spark, data_dir, warehouse_dir, t.SALES, t.CUSTOMERS)


def mart_product_baskets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the basket mart: item and category lists, size class and category diversity per purchase."""
    return _rebuild_table(spark, data_dir, warehouse_dir, t.BASKETS, t.CUSTOMERS)


def mart_customer_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the customer summary mart: lifetime totals, promotion usage and segments per customer."""
    return _rebuild_table(spark, data_dir, warehouse_dir, t.CUSTOMER_SUMMARY)


def mart_customer_monthly_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build monthly activity metrics per customer, with cohort and first-month promotion behaviour."""
    return _rebuild_table(spark, data_dir, warehouse_dir, t.CUSTOMER_MONTHS)


def mart_customer_monthly_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build monthly activity metrics per customer, with running totals and the month-end segment."""
    return _rebuild_table(spark, data_dir, warehouse_dir, t.CUSTOMER_HISTORY)


def mart_category_product_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the product mart: metrics, growth, market position and performance class per product and month."""
    return _rebuild_table(spark, data_dir, warehouse_dir, t.PRODUCT_PERFORMANCE)


def product_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, quantity, customer count, promotion shares and prices per product. Writes no table."""
    shop = Shop.reading(spark, data_dir)
    sales = shop.for_rescans(t.SALES, shop[t.SALES].selectExpr(*products.SALES_COLUMNS))
    return cast_decimals_to_double(products.aggregate_monthly_metrics(sales))


def product_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly growth, running totals, market share and revenue rank per product. Writes no table."""
    mart = Shop.reading(spark, data_dir)[t.PRODUCT_PERFORMANCE]
    return cast_decimals_to_double(
        mart.selectExpr(*t.PRODUCT_MONTH_KEY, *t.PRODUCT_GROWTH)
    )


def _rebuild_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    table: Table,
    *upstream_tables: Table
) -> DataFrame:
    """Rebuild a table, materializing ``upstream_tables`` first so their sizes are known when planning joins."""
    shop = materialize_tables(
        Shop.writing(spark, data_dir, warehouse_dir), *upstream_tables
    )
    rebuild_table(shop, table)
    return table.present(shop.warehouse.read(table))
