"""Approximate aggregations with known error bounds. Each scans all rows but shuffles only fixed-size sketches."""

import math

from pyspark.sql import DataFrame

from tillworks.operators.frames import project, aggregate_by

QUARTILES = (25, 50, 75)


def segment_thresholds(
    customer_summary: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate purchase and revenue quartiles for customers with purchases, with a rank error of ``1 / accuracy``.

    The results are suitable values for ``frequency_limits`` and ``value_limits`` in the settings.
    """
    fractions = ", ".join(str(percentile / 100) for percentile in QUARTILES)
    measures = ("total_purchases", "total_revenue")
    quartiles = aggregate_by(
        customer_summary.filter("total_purchases > 0"),
        [],
        customer_count="count(*)",
        **{
            measure: f"percentile_approx(double({measure}), array({fractions}), {accuracy})"
            for measure in measures
        },
    )
    thresholds = ", ".join(
        f"struct('{measure}' AS measure, {percentile} AS percent, {measure}[{index}] AS threshold)"
        for measure in measures
        for index, percentile in enumerate(QUARTILES)
    )
    return project(
        quartiles.filter("customer_count > 0"),
        f"inline(array({thresholds}))",
        "customer_count",
    )


def category_reach(sales: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate monthly and cumulative distinct customers per category.

    Monthly HyperLogLog sketches of ``2 ** precision`` registers are merged chronologically, so returning customers
    are counted once. The standard error at the default precision is below one percent.
    """
    group_cols = ["item_category", "year", "month"]
    monthly_sketches = aggregate_by(
        sales.filter("year IS NOT NULL AND customer_key IS NOT NULL"),
        group_cols,
        line_count="count(*)",
        # Hash the key first because the sketch ignores empty strings.
        buyers=f"hll_sketch_agg(xxhash64(customer_key), {precision})",
    )
    cumulative_window = (
        "PARTITION BY item_category ORDER BY year, month ROWS UNBOUNDED PRECEDING"
    )
    return project(
        monthly_sketches,
        *group_cols,
        "line_count",
        monthly_customers="hll_sketch_estimate(buyers)",
        customers_till_date=f"hll_sketch_estimate(hll_union_agg(buyers) OVER ({cumulative_window}))",
    )


def frequent_baskets(baskets: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find each month's frequent item combinations using a frequent-items sketch.

    The result includes every combination with at least ``min_support`` of the month's purchases, and none with less
    than half of that. The sketch is sized to keep the estimation error within a fifth of ``min_support``, and the
    cutoff is halfway between the two bounds.
    """
    cutoff = 0.75 * min_support
    top_k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(20 / min_support)
    monthly_top_k = aggregate_by(
        baskets.filter("year IS NOT NULL"),
        ["year", "month"],
        leaders=f"approx_top_k(item_keys_list, {top_k}, {max_items_tracked})",
        month_purchases="count(*)",
    )
    candidates = project(
        monthly_top_k,
        "year",
        "month",
        "inline(leaders) AS (item_keys_list, estimated_frequency)",
        "month_purchases",
    )
    return candidates.filter(f"estimated_frequency >= {cutoff} * month_purchases")
