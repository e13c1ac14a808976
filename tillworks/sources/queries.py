"""Entry points that load delivered files. Without ``warehouse_dir`` they land under ``spark.checkpoint.dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources import landing
from tillworks.sources.feeds import PURCHASE_FILE_LINES, read_feed
from tillworks.sources.warehouse import Warehouse


def load_csv_feeds(
    spark: SparkSession, delivery_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the three CSV feeds into the landing layer and return a profile of every column."""
    warehouse = Warehouse(spark, warehouse_dir)
    landing.land_feeds(warehouse, delivery_dir)
    return landing.profile_landing_tables(warehouse)


def load_purchase_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load purchase file lines into the landing layer, quarantine invalid ones and return each line's load status."""
    warehouse = Warehouse(spark, warehouse_dir)
    landing.land_purchase_files(
        warehouse, read_feed(spark, data_dir, PURCHASE_FILE_LINES)
    )
    return landing.purchase_file_outcomes(warehouse)
