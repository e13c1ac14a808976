"""Streaming job that maintains the item history from the item change log."""

from pyspark.sql import DataFrame

from tillworks.models import dimensions, staging
from tillworks.models import tables as t
from tillworks.operators.frames import with_columns, union_by_name
from tillworks.plans.lineage import Shop
from tillworks.sources.feeds import ITEM_LOGS
from tillworks.sources.scratch import materialize
from tillworks.streaming.runner import StreamJob


def item_history(shop: Shop) -> StreamJob:
    """Build a job that maintains the SCD Type 2 item dimension, handling late, duplicate and out-of-order changes.

    The state store holds the preferred record for each log ID. When that record changes, the history is rebuilt
    for its item and for the item that the ID previously belonged to. Both are replaced in a single commit, so
    readers never see a gap, an overlap or two current versions. Only the IDs are read from buckets with no
    affected items.
    """
    warehouse = shop.warehouse

    def merge_batch(changes_df: DataFrame) -> None:
        staged_df = t.STAGED_ITEMS.conform(staging.flatten_payloads(changes_df))
        if not warehouse.head(t.ITEMS):
            warehouse.replace(
                t.ITEMS, t.ITEMS.conform(dimensions.item_history(staged_df))
            )
            return
        outdated_df = warehouse.read_matching(
            t.ITEMS, changes_df.selectExpr("log_item_id")
        )
        item_keys_df = materialize(
            union_by_name([outdated_df, staged_df]).selectExpr("item_key").distinct()
        )
        existing_df = with_columns(
            warehouse.read_matching(t.ITEMS, item_keys_df),
            time_log_created_utc="valid_from",
        )
        unchanged_df = t.STAGED_ITEMS.conform(existing_df).join(
            changes_df, "log_item_id", "anti"
        )
        history_df = dimensions.item_history(union_by_name([staged_df, unchanged_df]))
        warehouse.exchange(t.ITEMS, item_keys_df, t.ITEMS.conform(history_df))

    return StreamJob(
        warehouse, t.ITEMS, ITEM_LOGS, staging.preferred_twins, merge_batch
    )
