"""Upserts, refreshes and restatements of stored tables. Each reports the changes it made."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tillworks.functions.times import to_local_date, parse_timestamp
from tillworks.models import facts, pricing, staging
from tillworks.models import tables as t
from tillworks.operators.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillworks.operators.joins import find_changed_rows, join_null_safe, lookup
from tillworks.operators.sieve import (
    find_changed_hashes,
    hash_expr,
    split_by_bloom_filter,
    split_by_candidate_keys,
)
from tillworks.plans.build import rebuild_table
from tillworks.plans.lineage import Shop
from tillworks.sources.feeds import ITEM_LOGS
from tillworks.sources.folders import TemporaryFolder
from tillworks.sources.scratch import materialize, create_scratch_folder
from tillworks.sources.sizes import is_large


def merge_purchase_updates(shop: Shop, updates: DataFrame) -> DataFrame:
    """Upsert a batch of corrected and new purchases into the staged lines, adding any new columns to the schema.

    Rows are never deleted, even if a corrected basket no longer contains them. Returns the full table with a
    ``merge_action`` column of 'updated', 'inserted' or 'kept'.
    """
    warehouse, table = shop.warehouse, t.STAGED_LINES
    existing_keys = project(warehouse.read(table), *table.key, was_stored="true")
    batch = materialize(table.conform(staging.stage_purchases(updates, shop.settings)))
    warehouse.upsert(table, batch)

    batch_keys = batch.selectExpr(*table.key)
    matched_keys = join_null_safe(
        split_by_candidate_keys(existing_keys, batch_keys)[0],
        batch_keys,
        table.key,
        "semi",
    )
    merge_actions = project(
        join_null_safe(batch_keys, matched_keys, table.key, "left"),
        *table.key,
        merge_action="IF(was_stored, 'updated', 'inserted')",
    )
    candidate_lines, unchanged_lines = split_by_candidate_keys(
        warehouse.read(table), batch_keys
    )
    merged = union_by_name(
        [
            join_null_safe(candidate_lines, merge_actions, table.key, "left"),
            unchanged_lines,
        ]
    )
    return with_columns(merged, merge_action="coalesce(merge_action, 'kept')")


def refresh_staged_lines(shop: Shop) -> DataFrame:
    """Fully refresh the staged purchase lines and return those that were missing, extra or stale.

    For large tables, only the lines of purchases whose checksums differ are shuffled for comparison.
    """
    table = t.STAGED_LINES
    old = shop.warehouse.read(table)
    rebuild_table(shop, table)
    new = shop.warehouse.read(table)
    if is_large(new):
        changed_hashes = materialize(
            find_changed_hashes(old, new, ["purchase_key"], table.columns)
        )
        old, new = (
            split_by_bloom_filter(
                snapshot, hash_expr(["purchase_key"]), changed_hashes
            )[0]
            for snapshot in (old, new)
        )
    value_columns = [column for column in table.columns if column not in table.key]
    return project(
        find_changed_rows(old, new, table.key, value_columns),
        *table.key,
        drift="CASE WHEN old IS NULL THEN 'missing' WHEN new IS NULL THEN 'extra' ELSE 'stale' END",
        order_date="coalesce(new, old).order_date",
        old_item_count="old.item_count",
        new_item_count="new.item_count",
        old_basket_value="old.total_basket_value",
        new_basket_value="new.total_basket_value",
    )


def restate_line_fact(shop: Shop, late_item_logs: DataFrame) -> DataFrame:
    """Reprice the stored line fact for late-arriving item log rows and return the lines whose amounts changed.

    Only affected items are repriced, starting from their earliest affected timestamp, and only lines whose price
    or item version changes are written. The operation is idempotent and safe to retry after an interruption.
    Run it between loads, and rebuild the fact's downstream tables afterwards.
    """
    warehouse, table = shop.warehouse, t.LINE_FACT
    # The high-water mark also excludes late-arriving rows from the stored item tables, so rebuild those first.
    for stale_table in filter(warehouse.head, (t.STAGED_ITEMS, t.ITEMS)):
        rebuild_table(shop, stale_table)

    with create_scratch_folder(shop.spark) as scratch:
        # A late row can supersede a duplicate with the same log ID but a different item or timestamp.
        late_ids = materialize(
            late_item_logs.selectExpr("log_item_id").distinct(), scratch
        )
        matching_logs = lookup(shop[ITEM_LOGS], late_ids, ["log_item_id"], "semi")
        affected_items = materialize(
            aggregate_by(
                matching_logs,
                ["item_key"],
                affected_from=f"min({parse_timestamp('time_log_created_utc')})",
            ),
            scratch,
        )
        items, promotions = (
            df.join(affected_items, "item_key", "semi")
            for df in shop.read(t.ITEMS, t.PROMOTIONS)
        )
        items = materialize(items, scratch)
        prefilter_lines = _build_late_version_filter(shop, items, late_ids, scratch)

        def filter_affected_lines(lines: DataFrame) -> DataFrame:
            return (
                prefilter_lines(lines)
                .join(affected_items, "item_key")
                .filter("time_order_received_utc >= affected_from")
            )

        repriced_lines = facts.line_items(
            filter_affected_lines(shop[t.STAGED_LINES]),
            items,
            promotions,
            shop.settings,
        )
        value_columns = [
            column
            for column in (*table.columns, *table.internal)
            if column not in table.key
        ]
        differences = find_changed_rows(
            filter_affected_lines(warehouse.read(table)),
            repriced_lines,
            table.key,
            value_columns,
        )
        changes = materialize(
            differences.filter(
                _change_condition([*t.LINE_AMOUNT_COLUMNS, *table.internal])
            )
        )

    new_lines = changes.filter("new IS NOT NULL").selectExpr(*table.key, "new.*")
    warehouse.exchange(table, changes.selectExpr(*table.key), table.conform(new_lines))
    return project(
        changes.filter(_change_condition(t.LINE_AMOUNT_COLUMNS)),
        *table.key,
        order_date="coalesce(new, old).order_date",
        change_type="CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'repriced' END",
        old_unit_price="old.unit_price_at_purchase",
        new_unit_price="new.unit_price_at_purchase",
        old_line_value="old.line_item_value_after_discount",
        new_line_value="new.line_item_value_after_discount",
    )


def _build_late_version_filter(
    shop: Shop, items: DataFrame, late_ids: DataFrame, scratch: TemporaryFolder
) -> Callable[[DataFrame], DataFrame]:
    """Build a pre-filter that skips lines the late log IDs can't have changed. It is a no-op unless the fact is large.

    A line can change only if its item version, either now or when it was priced, has a late log ID. The filter keeps
    every line in the corresponding (item, week) pairs.
    """
    stored_lines = shop.warehouse.read(t.LINE_FACT)
    if not is_large(stored_lines):
        return lambda lines: lines
    weekly_grid = replace(pricing.build_range_join_grid(shop.settings), width=7)
    item_week_hash = hash_expr(
        [
            "item_key",
            weekly_grid.cell(
                to_local_date("time_order_received_utc", weekly_grid.zone)
            ),
        ]
    )
    candidate_versions = split_by_candidate_keys(items, late_ids)[0].filter(
        "valid_from < valid_to"
    )
    version_weeks = with_columns(
        candidate_versions, week=weekly_grid.cells_of_times("valid_from", "valid_to")
    )
    current_hashes = project(version_weeks, key_hash=hash_expr(["item_key", "week"]))
    previous_hashes = project(
        split_by_candidate_keys(stored_lines, late_ids)[0], key_hash=item_week_hash
    )
    target_hashes = materialize(
        union_by_name([current_hashes, previous_hashes]), scratch
    )
    return lambda lines: split_by_bloom_filter(lines, item_week_hash, target_hashes)[0]


def _change_condition(columns: Sequence[str]) -> str:
    return " OR ".join(
        [
            "old IS NULL",
            "new IS NULL",
            *(f"NOT old.{column} <=> new.{column}" for column in columns),
        ]
    )
