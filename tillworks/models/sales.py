"""The sales and basket marts: facts denormalized with their dimension attributes for analysis."""

from pyspark.sql import DataFrame

from tillworks.functions import labels
from tillworks.functions.numbers import rounded_mean
from tillworks.models import facts
from tillworks.models.pricing import VERSION_COLUMNS
from tillworks.models.tables import CUSTOMER_ATTRIBUTES, DAY_ATTRIBUTES, LINE_KEY
from tillworks.operators.frames import with_columns, project
from tillworks.operators.ids import pack_ids, unpack_ids
from tillworks.operators.joins import lookup
from tillworks.sources.sizes import is_large


def sales_summary(
    lines: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    dates: DataFrame,
    has_few_customers: bool = False,
) -> DataFrame:
    """Build ``mart_sales_summary``: priced lines enriched with item, promotion, customer and calendar attributes.

    Lines are not repriced: each already has its applied promotion and item version ID. Lines priced in the same
    plan also have that version's columns, so the item lookup is skipped. No lines are dropped, even if the catalog
    has changed since they were priced.

    ``is_first_purchase`` is true for all orders on a customer's first purchase date. Set ``has_few_customers`` only
    if ``customers`` is small enough to broadcast, which avoids shuffling the wide line rows.
    """
    if not set(VERSION_COLUMNS) <= set(lines.columns):
        join_keys = ["log_item_id", "item_key"]
        lines = lookup(
            lines,
            project(items, *join_keys, *VERSION_COLUMNS, item_is_current="is_current"),
            join_keys,
        )
    customer_attributes = project(customers, "customer_key", *CUSTOMER_ATTRIBUTES)
    if has_few_customers:
        enriched_lines = lines.join(
            customer_attributes.hint("broadcast"), "customer_key", "left"
        )
    else:
        id_columns = LINE_KEY if is_large(lines) else ()
        enriched_lines = unpack_ids(
            lookup(pack_ids(lines, id_columns), customer_attributes, ["customer_key"]),
            id_columns,
        )
    return with_columns(
        add_date_attributes(enriched_lines, dates),
        **facts.FEE_MEASURES,
        is_first_purchase="(order_date = first_purchase_date) IS TRUE",
        delivery_distance_category=labels.distance_class("delivery_distance_meters"),
    )


def add_date_attributes(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Left join the date dimension on ``order_date``. Its attributes are null for dates outside the calendar."""
    return df.join(
        project(dates, *DAY_ATTRIBUTES, order_date="date").hint("broadcast"),
        "order_date",
        "left",
    )


def product_baskets(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Build ``mart_product_baskets``: one row per purchase with sorted lists of its items and categories.

    Each collected list is bounded by the size of the basket in a single feed row.
    """
    baskets = facts.purchases(
        sales,
        first_purchase_date="max_by(first_purchase_date, time_order_received_utc)",
        item_keys="sort_array(collect_list(item_key))",
        item_names="sort_array(collect_list(IF(item_name_en IS NULL, NULL, struct(item_key, item_name_en))))",
        categories="sort_array(collect_set(item_category))",
        avg_item_quantity_per_line_item=rounded_mean("item_count"),
        max_item_quantity_in_basket="max(item_count)",
    )
    return with_columns(
        add_date_attributes(baskets, dates),
        is_repeat_purchase="(order_date > first_purchase_date) IS TRUE",
        item_names_list=_array_join_or_null("item_names.item_name_en", " | "),
        item_keys_list=_array_join_or_null("item_keys", ","),
        categories_list=_array_join_or_null("categories", " | "),
        unique_categories_in_basket="bigint(size(categories))",
        basket_size=labels.basket_size("unique_items"),
        basket_category_diversity=labels.category_diversity("size(categories)"),
        delivery_distance_category=labels.distance_class("delivery_distance_meters"),
    )


def _array_join_or_null(array_expr: str, separator: str) -> str:
    return f"IF(size({array_expr}) = 0, NULL, array_join({array_expr}, '{separator}'))"
