"""Basket-level reports. An item combination is a set of items, ignoring quantities."""

from pyspark.sql import DataFrame

from tillworks.functions.numbers import mean
from tillworks.operators.frames import aggregate_by
from tillworks.operators.ranking import top_n


def common_baskets(baskets: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent item combinations with their average basket value."""
    combinations = aggregate_by(
        baskets,
        ["item_keys_list"],
        frequency="count(*)",
        avg_basket_value=mean("total_basket_value"),
    )
    return top_n(combinations, limit, by="frequency", ties=["item_keys_list"])


def composition_matrix(baskets: DataFrame) -> DataFrame:
    """Return purchase count, average value and average units by basket size and category diversity."""
    return aggregate_by(
        baskets,
        ["basket_size", "basket_category_diversity"],
        purchase_count="count(*)",
        avg_basket_value=mean("total_basket_value"),
        avg_items=mean("total_items"),
    )


def repeated_baskets(baskets: DataFrame, limit: int = 20) -> DataFrame:
    """Return the combinations most often repurchased by the same customer. Null customer keys form one group."""
    group_keys = ["customer_key", "item_keys_list"]
    basket_stats = aggregate_by(
        baskets,
        group_keys,
        repeat_count="count(*)",
        avg_value=mean("total_basket_value"),
    )
    return top_n(
        basket_stats.filter("repeat_count > 1"),
        limit,
        by="repeat_count",
        ties=group_keys,
    )
