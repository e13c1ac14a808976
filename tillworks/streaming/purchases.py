"""Tables updated incrementally from the purchase stream, using only the latest version of each purchase.

For each purchase, Spark's state store holds only its record count, its latest arrival time and the order months of all
its versions. There is no watermark, so late rows are never dropped. A batch reprocesses exactly those months: all other
months of the line- and purchase-level tables are neither read nor written, and within an affected month only the
buckets of corrected purchases are rewritten. The customer jobs also track every customer a purchase has ever belonged
to, and recompute only those customers.

The item log and the promotions are snapshotted when a job is created.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillworks.functions.times import to_local_date, parse_timestamp
from tillworks.models import customers, facts, pricing, products, sales, staging
from tillworks.models import tables as t
from tillworks.operators.frames import with_columns, union_by_name, aggregate_by
from tillworks.operators.joins import fits_broadcast
from tillworks.operators.sieve import split_by_candidate_keys
from tillworks.plans.lineage import Shop
from tillworks.sources.feeds import PURCHASE_LOGS
from tillworks.sources.scratch import materialize
from tillworks.sources.sizes import is_large
from tillworks.sources.warehouse import Month, Table
from tillworks.streaming.runner import StreamJob

Step = Callable[[DataFrame], DataFrame]

LIVE = "live"

CUSTOMER_TOTALS = Table(
    "customer_totals",
    LIVE,
    "customer_key purchases basket_value fees first_order_time last_order_time".split(),
    key=["customer_key"],
    bucketed_by="customer_key",
    sorted_by=["customer_key"],
)

_MONTH_START = "trunc(order_date, 'MM') AS month_start_date"


def line_facts(shop: Shop) -> StreamJob:
    """Maintain the line fact table. A correction replaces all lines of its purchase."""
    apply_pricing = _build_pricing_step(shop)

    def apply_changes(changes: DataFrame) -> None:
        lines = t.LINE_FACT.conform(
            apply_pricing(staging.explode_baskets(changes, shop.settings))
        )
        shop.warehouse.exchange(
            t.LINE_FACT,
            changes.selectExpr("purchase_key"),
            lines,
            months=_get_affected_months(changes),
        )

    return _build_purchase_job(shop, t.LINE_FACT, apply_changes)


def customer_totals(shop: Shop) -> StreamJob:
    """Maintain each customer's order count, spend and first and last order time, regardless of basket contents."""

    def build_entries(changes: DataFrame) -> DataFrame:
        purchases = staging.cast_purchase_columns(
            changes.filter("customer_key IS NOT NULL"), shop.settings
        )
        return purchases.selectExpr("purchase_key", *facts.PURCHASE_HEADER)

    def aggregate_monthly(purchases: DataFrame) -> DataFrame:
        return aggregate_by(
            purchases,
            ["customer_key", _MONTH_START],
            purchases="count(*)",
            basket_value="sum(coalesce(total_basket_value, 0))",
            fees="sum(coalesce(service_fee, 0) + coalesce(courier_base_fee, 0))",
            first_order_time="min(time_order_received_utc)",
            last_order_time="max(time_order_received_utc)",
        )

    def build_summary(monthly_totals: DataFrame) -> DataFrame:
        return aggregate_by(
            monthly_totals,
            ["customer_key"],
            **{
                column: f"sum({column})"
                for column in ("purchases", "basket_value", "fees")
            },
            first_order_time="min(first_order_time)",
            last_order_time="max(last_order_time)",
        )

    return _build_customer_job(
        shop, CUSTOMER_TOTALS, build_entries, aggregate_monthly, build_summary
    )


def customer_months(shop: Shop) -> StreamJob:
    """Maintain the monthly customer mart, including cohorts, running totals and segments."""
    apply_pricing = _build_pricing_step(shop)
    dates = shop[t.DATES]

    def build_entries(changes: DataFrame) -> DataFrame:
        # A purchase without priced lines has no measures, but can still be the customer's first purchase.
        lines = staging.explode_baskets(
            changes.filter("customer_key IS NOT NULL"), shop.settings
        )
        purchase_parts = facts.purchases(
            apply_pricing(lines.filter("order_date IS NOT NULL"), keep_unpriced=True),
            "is_priced",
        )
        activity = with_columns(
            purchase_parts, unique_items="IF(is_priced, unique_items, NULL)"
        )
        return activity.selectExpr("purchase_key", *customers.ACTIVITY_COLUMNS)

    def aggregate_monthly(purchases: DataFrame) -> DataFrame:
        first_order_dates = aggregate_by(
            purchases, ["customer_key", _MONTH_START], first_day="min(order_date)"
        )
        activity = customers.aggregate_monthly_activity(
            purchases.filter("unique_items IS NOT NULL"), dates
        )
        return first_order_dates.join(
            activity, ["customer_key", "month_start_date"], "left"
        )

    def build_summary(monthly_totals: DataFrame) -> DataFrame:
        first_purchases = aggregate_by(
            monthly_totals, ["customer_key"], first_purchase_date="min(first_day)"
        )
        metrics = customers.with_cohorts(
            monthly_totals.filter("purchases_this_month IS NOT NULL"), first_purchases
        )
        return customers.monthly_summary(metrics, shop.settings)

    return _build_customer_job(
        shop, t.CUSTOMER_HISTORY, build_entries, aggregate_monthly, build_summary
    )


def product_performance(shop: Shop) -> StreamJob:
    """Maintain the product mart, including growth rates, ranks and classes.

    One sale affects the share and rank of every product in its category, so affected months are recomputed in full.
    """
    apply_pricing = _build_pricing_step(shop)
    dates = shop[t.DATES]
    warehouse = shop.warehouse
    table = t.PRODUCT_PERFORMANCE
    ledger_table = Table(
        f"{table.name}_ledger",
        LIVE,
        (),
        dated_by="order_date",
        bucketed_by="purchase_key",
    )
    monthly_table = Table(
        f"{table.name}_months",
        LIVE,
        (),
        dated_by=table.dated_by,
        sorted_by=table.sorted_by,
    )

    def apply_changes(changes: DataFrame) -> None:
        changed_months = _get_affected_months(changes)
        lines = apply_pricing(staging.explode_baskets(changes, shop.settings))
        entries = t.LINE_FACT.conform(
            lines,
            "item_category",
            "item_name_en",
            "brand_name",
            "product_price_incl_vat",
        )
        warehouse.exchange(
            ledger_table,
            changes.selectExpr("purchase_key"),
            entries,
            months=changed_months,
        )
        sales_lines = sales.add_date_attributes(
            warehouse.read(ledger_table, changed_months), dates
        )
        warehouse.replace(
            monthly_table,
            products.aggregate_monthly_metrics(sales_lines),
            months=changed_months,
        )
        summary = table.conform(
            products.with_market_position(warehouse.read(monthly_table))
        )
        affected_rows, months = _select_affected_months(
            table, summary, changed_months, warehouse.months(monthly_table)
        )
        warehouse.replace(table, affected_rows, months=months)

    return _build_purchase_job(shop, table, apply_changes)


def _build_customer_job(
    shop: Shop,
    table: Table,
    build_entries: Step,
    aggregate_monthly: Step,
    build_summary: Step,
) -> StreamJob:
    """Build a job that maintains a customer summary via two intermediate tables, all three bucketed by customer.

    The ledger stores the output of ``build_entries`` for the latest version of each purchase. The monthly table stores
    the totals from ``aggregate_monthly``, and ``build_summary`` derives the summary from those totals alone. A batch
    reads only the buckets of its purchases' current and previous customers and recomputes only their rows. Aggregates
    are recomputed rather than incremented or decremented, so replaying a batch can't double-count.
    """
    warehouse = shop.warehouse
    layout = {"bucketed_by": "customer_key", "sorted_by": ["customer_key"]}
    ledger_table = Table(
        f"{table.name}_ledger", LIVE, (), dated_by="order_date", **layout
    )
    monthly_table = Table(
        f"{table.name}_months", LIVE, (), dated_by="month_start_date", **layout
    )

    def apply_changes(changes: DataFrame) -> None:
        changed_months = _get_affected_months(changes)
        purchase_customers = changes.selectExpr(
            "purchase_key", "explode(customers_seen) AS customer_key"
        )
        affected_customers = materialize(
            purchase_customers.selectExpr("customer_key").distinct()
        )
        lookup_keys = (
            affected_customers.hint("broadcast")
            if fits_broadcast(affected_customers)
            else affected_customers
        )
        warehouse.exchange(
            ledger_table,
            purchase_customers,
            build_entries(changes),
            months=changed_months,
        )
        monthly_totals = aggregate_monthly(
            warehouse.read_matching(ledger_table, lookup_keys, changed_months)
        )
        warehouse.exchange(
            monthly_table, affected_customers, monthly_totals, months=changed_months
        )
        summary = table.conform(
            build_summary(warehouse.read_matching(monthly_table, lookup_keys))
        )
        affected_rows, months = _select_affected_months(
            table, summary, changed_months, warehouse.months(monthly_table)
        )
        warehouse.exchange(table, affected_customers, affected_rows, months=months)

    return _build_purchase_job(
        shop, table, apply_changes, customers_seen="customer_key"
    )


def _select_affected_months(
    table: Table,
    summary: DataFrame,
    changed_months: set[Month],
    stored_months: set[Month],
) -> tuple[DataFrame, list[Month] | None]:
    """Return the summary rows and months that may have changed, or the full summary if the table isn't monthly."""
    earliest_month = min(filter(None, changed_months), default=None)
    if not table.dated_by or not earliest_month:
        return summary, None
    affected_months = [
        month
        for month in changed_months | stored_months
        if month and month >= earliest_month
    ]
    return (
        summary.filter(f"{table.dated_by} >= DATE'{earliest_month}'"),
        affected_months,
    )


def _build_purchase_job(
    shop: Shop,
    table: Table,
    apply_changes: Callable[[DataFrame], None],
    **extra_state_exprs: str,
) -> StreamJob:
    """Build a streaming job that applies only the rows of each batch that are the latest version of their purchase.

    Each row carries ``months_seen`` and the values of any ``extra_state_exprs``, collected across all versions of its
    purchase. The raw rows bypass the state store. The state of a purchase received only once can be derived from its
    row, so only purchases received more than once are joined to their updated state, within the batch.
    """
    order_date = to_local_date(
        parse_timestamp("time_order_received_utc"), shop.settings.time_zone
    )
    state_exprs = {
        "months_seen": f"coalesce(string(trunc({order_date}, 'MM')), '')",
        **extra_state_exprs,
    }

    def track_state(feed: DataFrame) -> DataFrame:
        agg_exprs = {name: f"collect_set({expr})" for name, expr in state_exprs.items()}
        states = aggregate_by(
            feed,
            ["purchase_key"],
            landed_at="max(landed_at)",
            **agg_exprs,
            deliveries="count(*)",
        )
        return union_by_name([feed, states.filter("deliveries > 1").drop("deliveries")])

    def process_batch(batch: DataFrame) -> None:
        states = batch.filter("months_seen IS NOT NULL").selectExpr(
            "purchase_key", "landed_at AS last", *state_exprs
        )
        rows = batch.filter(
            "months_seen IS NULL AND purchase_key IS NOT NULL AND landed_at IS NOT NULL"
        ).drop(*state_exprs)
        duplicate_candidates, *unique_dfs = (
            split_by_candidate_keys(rows, states.selectExpr("purchase_key"))
            if is_large(rows)
            else [rows]
        )
        joined = staging.get_latest_purchases(duplicate_candidates).join(
            states, "purchase_key", "left"
        )
        latest = materialize(
            joined.filter("last IS NULL OR landed_at = last").drop("last")
        )
        state_columns = {
            name: f"coalesce({name}, array_compact(array({expr})))"
            for name, expr in state_exprs.items()
        }
        apply_changes(
            with_columns(union_by_name([latest, *unique_dfs]), **state_columns)
        )

    return StreamJob(shop.warehouse, table, PURCHASE_LOGS, track_state, process_batch)


def _get_affected_months(changes: DataFrame) -> set[Month]:
    """Return the current and all previous order months of the changed purchases."""
    return {
        month or None
        for (month,) in changes.selectExpr("explode(months_seen)").distinct().collect()
    }


def _build_pricing_step(shop: Shop) -> Callable[..., DataFrame]:
    timeline = pricing.build_price_timeline(
        *shop.read(t.ITEMS, t.PROMOTIONS), shop.settings
    ).stored()
    return partial(facts.price_lines, timeline=timeline)
