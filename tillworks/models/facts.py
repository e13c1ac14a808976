"""The two fact tables: priced line items and purchases."""

from datetime import date

from pyspark.sql import DataFrame

from tillworks.functions.numbers import money, percent, quotient, sum_if
from tillworks.models.pricing import PriceTimeline, build_price_timeline
from tillworks.operators.frames import with_columns, aggregate_by
from tillworks.operators.ids import pack_ids, unpack_ids
from tillworks.settings import DEFAULTS, Settings

# Purchase-level columns that are repeated on every line item.
PURCHASE_HEADER = """
    customer_key time_order_received_utc order_date delivery_distance_meters
    service_fee courier_base_fee total_basket_value
""".split()

FEE_MEASURES = {
    "total_fees": "service_fee + courier_base_fee",
    "fees_as_percent_of_basket": percent(
        "service_fee + courier_base_fee", "total_basket_value"
    ),
}


def price_lines(
    staged_lines: DataFrame, timeline: PriceTimeline, keep_unpriced: bool = False
) -> DataFrame:
    """Join lines to a price timeline and compute their amounts, each rounded once from the unrounded unit price.

    With ``keep_unpriced``, lines without a matching item version are retained, with ``is_priced`` set to false.
    """
    lines = timeline.attach(staged_lines, "left" if keep_unpriced else "inner")
    return with_columns(
        (
            with_columns(lines, is_priced="price_from IS NOT NULL")
            if keep_unpriced
            else lines
        ),
        unit_price_at_purchase=money("price_paid"),
        line_item_value_before_discount=money(
            "try_multiply(item_count, product_price_incl_vat)"
        ),
        line_item_value_after_discount=money("try_multiply(item_count, price_paid)"),
        discount_amount=money(
            "IF(is_on_promotion, try_multiply(item_count, product_price_incl_vat - price_paid), 0)"
        ),
    )


def line_items(
    staged_lines: DataFrame,
    items: DataFrame,
    promotions: DataFrame,
    settings: Settings = DEFAULTS,
    since: date | None = None,
    keep_unpriced: bool = False,
) -> DataFrame:
    """Build ``fact_purchase_line_items``: lines priced with the item version and promotion in effect at order time.

    Lines without an item version at that time are dropped unless ``keep_unpriced`` is set (see
    :func:`price_lines`). If ``since`` is given, the caller must ensure that no line is dated earlier.
    """
    return price_lines(
        staged_lines,
        build_price_timeline(items, promotions, settings, since),
        keep_unpriced,
    )


def purchases(lines: DataFrame, *apart: str, **measures: str) -> DataFrame:
    """Build ``fact_purchases``: priced lines aggregated by purchase, with any extra ``measures`` in the same pass.

    Header columns come from the line with the latest order time, which matters when an incremental load has left
    lines from an earlier version of the purchase in place. ``apart`` lists additional grouping columns.
    """
    # The item join spreads a purchase's few lines across partitions, so map-side aggregation gains nothing.
    partitioned_lines = pack_ids(
        lines, ["purchase_key", "customer_key", "item_key"]
    ).repartition("purchase_key")
    purchase_totals = aggregate_by(
        unpack_ids(partitioned_lines, ["customer_key", "item_key"]),
        ["purchase_key", *apart],
        header=f"max_by(struct({', '.join(PURCHASE_HEADER)}), time_order_received_utc)",
        total_basket_value_before_discounts="sum(line_item_value_before_discount)",
        total_items="sum(item_count)",
        unique_items="count(*)",
        items_on_promotion_count=sum_if("is_on_promotion", "item_count"),
        line_items_on_promotion="count_if(is_on_promotion)",
        promotion_discount_amount="sum(discount_amount)",
        **measures,
    )
    return with_columns(
        unpack_ids(purchase_totals, ["purchase_key"]).selectExpr(
            "* EXCEPT (header)", "header.*"
        ),
        **FEE_MEASURES,
        total_order_value="total_basket_value + service_fee + courier_base_fee",
        avg_item_price=quotient("total_basket_value", "total_items"),
        has_promotion_items="(items_on_promotion_count > 0) IS TRUE",
    )
