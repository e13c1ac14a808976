"""The shop's raw feeds and their declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.sources.folders import Folder
from tillworks.sources.warehouse import Table

LANDING = "landing"

# Identifies the delivery that each row came from in landing tables that accumulate deliveries.
DELIVERY_COLUMN = "delivery_number"


@dataclass(frozen=True, eq=False)
class Feed(Table):
    """A landing table whose column types are declared explicitly because they can't be inferred."""

    types: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )


def _define_feed(name: str, /, **types: str) -> Feed:
    return Feed(name, LANDING, list(types), types=types)


PURCHASE_LOGS = _define_feed(
    "purchase_logs",
    purchase_key="STRING",
    customer_key="STRING",
    time_order_received_utc="STRING",
    delivery_distance_line_meters="INT",
    service_fee="DOUBLE",
    courier_base_fee="DOUBLE",
    total_basket_value="DOUBLE",
    item_basket_description="STRING",
    landed_at="TIMESTAMP_NTZ",
)
ITEM_LOGS = _define_feed(
    "item_logs",
    log_item_id="STRING",
    item_key="STRING",
    time_log_created_utc="STRING",
    payload="STRING",
    landed_at="TIMESTAMP_NTZ",
)
PROMOS = _define_feed(
    "promos",
    promo_start_date="STRING",
    promo_end_date="STRING",
    item_key="STRING",
    promo_type="STRING",
    discount_in_percentage="STRING",
)
PURCHASE_UPDATES = _define_feed(
    "purchase_updates", **PURCHASE_LOGS.types, courier_tip="DOUBLE"
)
PURCHASE_FILE_LINES = _define_feed(
    "purchase_file_lines", file_name="STRING", line_no="BIGINT", line_text="STRING"
)

# The feeds from which the fifteen tables are built.
MAIN_FEEDS = (PURCHASE_LOGS, ITEM_LOGS, PROMOS)


def read_feed(
    spark: SparkSession, data_dir: str, feed: Feed, merge_schema: bool = False
) -> DataFrame:
    """Read a feed from the Parquet file or directory ``<data_dir>/<name>.parquet``.

    With ``merge_schema``, all file footers are read first and undeclared columns are appended to the declared schema.

    Item payloads compress so well that even a small file is expensive to parse. The item log is therefore
    repartitioned if it has fewer partitions than the cluster has cores.
    """
    path = f"{data_dir}/{feed.name}.parquet"
    df = spark.read.schema(feed.schema).parquet(path)
    if merge_schema and Folder(spark, path).names("."):
        inferred_schema = spark.read.parquet(path, mergeSchema=True).schema
        if extra_fields := [
            column
            for column in inferred_schema
            if column.name.lower() not in feed.columns
        ]:
            df = spark.read.schema(StructType([*df.schema, *extra_fields])).parquet(
                path
            )
    parallelism = spark.sparkContext.defaultParallelism
    if feed is ITEM_LOGS and df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def stream_feed(
    spark: SparkSession,
    input_dir: str,
    feed: Feed,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a feed from Parquet files arriving in a directory, oldest first, with an optional micro-batch size limit."""
    options = (
        {"maxBytesPerTrigger": max_bytes_per_trigger} if max_bytes_per_trigger else {}
    )
    return spark.readStream.schema(feed.schema).options(**options).parquet(input_dir)
