"""Business classification rules. The first matching condition sets the label; nulls fall through to the last label."""

from collections.abc import Sequence

# Labels as they appear in marts and reports, in display order.
DISTANCE_CLASSES = ("Very Close", "Close", "Medium", "Far")
BASKET_SIZES = (
    "Single Item",
    "Two Items",
    "Small Basket",
    "Medium Basket",
    "Large Basket",
)
CATEGORY_DIVERSITIES = ("Single Category", "Two Categories", "Multi-Category")
SEASONS = ("Winter", "Spring", "Summer", "Fall")
FREQUENCY_SEGMENTS = (
    "No Purchases",
    "One-Time Customer",
    "Occasional Customer",
    "Regular Customer",
    "Frequent Customer",
    "Very Frequent Customer",
)
VALUE_SEGMENTS = (
    "No Revenue",
    "Low Value",
    "Medium Value",
    "High Value",
    "Very High Value",
)
RECENCY_BANDS = (
    "Active (0-7 days)",
    "Recent (8-30 days)",
    "Inactive (31-90 days)",
    "Churned (>90 days)",
)
PROMO_USAGE_BANDS = (
    "No Promo Usage",
    "Low Promo Usage (1-24%)",
    "Medium Promo Usage (25-49%)",
    "High Promo Usage (50-74%)",
    "Very High Promo Usage (75%+)",
)
NEW = "New"
GROWTH_TRENDS = ("Accelerating", "Outperforming", "On Track", "Decline vs Category")
PERFORMANCE_CLASSES = (
    "Star Product",
    "Anchor (Cash Cow)",
    "Rising Trend",
    "Underperformer",
)

ACCELERATING, OUTPERFORMING, ON_TRACK, DECLINING = GROWTH_TRENDS
STAR, ANCHOR, RISING, UNDERPERFORMER = PERFORMANCE_CLASSES

# Product classification thresholds: growth vs. category (percentage points), revenue percentiles, purchase count.
TREND_MARGIN = 15
TOP_PERCENTILE = 0.9
SMALL_PERCENTILE = 0.5
RISING_MIN_PURCHASES = 10


def case_when(conditions: Sequence[str], labels: Sequence[str]) -> str:
    """Build a CASE expression mapping conditions to labels; ``labels`` has one extra entry for the ELSE branch."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{label}'"
        for condition, label in zip(conditions, labels[:-1], strict=True)
    )
    return f"CASE {when_clauses} ELSE '{labels[-1]}' END"


def label_ordinal(label: str, labels: Sequence[str], first: int = 1) -> str:
    """Map a label to its position in the display order, starting at ``first``."""
    when_clauses = " ".join(
        f"WHEN '{text}' THEN {ordinal}" for ordinal, text in enumerate(labels, first)
    )
    return f"CASE {label} {when_clauses} END"


def distance_class(meters: str) -> str:
    """Classify a delivery by distance in meters."""
    return case_when(
        [f"{meters} < {threshold}" for threshold in (2000, 5000, 10000)],
        DISTANCE_CLASSES,
    )


def basket_size(unique_items: str) -> str:
    """Classify a basket by its number of distinct items."""
    return case_when(
        [f"{unique_items} BETWEEN 1 AND {threshold}" for threshold in (1, 2, 5, 10)],
        BASKET_SIZES,
    )


def category_diversity(categories: str) -> str:
    """Classify a basket by its number of categories."""
    return case_when(
        [f"{categories} = {count}" for count in (1, 2)], CATEGORY_DIVERSITIES
    )


def season(month: str) -> str:
    """Map a month to its Northern Hemisphere meteorological season (winter is December to February)."""
    return case_when(
        [f"{month} % 12 < {threshold}" for threshold in (3, 6, 9)], SEASONS
    )


def frequency_segment(purchase_count: str, thresholds: Sequence[int]) -> str:
    """Segment customers by purchase count."""
    return case_when(
        [f"{purchase_count} <= {threshold}" for threshold in (0, 1, *thresholds)],
        FREQUENCY_SEGMENTS,
    )


def value_segment(revenue: str, thresholds: Sequence[float]) -> str:
    """Segment customers by revenue. Negative revenue matches no range and falls through to the last label."""
    return case_when(
        [f"{revenue} BETWEEN 0 AND {threshold}" for threshold in (0, *thresholds)],
        VALUE_SEGMENTS,
    )


def recency_band(days_idle: str) -> str:
    """Classify a customer by days since their last purchase."""
    return case_when(
        [f"{days_idle} <= {threshold}" for threshold in (7, 30, 90)], RECENCY_BANDS
    )


def promo_usage_band(usage_percent: str) -> str:
    """Classify a customer by the percentage of their purchases that used a promotion."""
    band_conditions = [f"{usage_percent} < {threshold}" for threshold in (25, 50, 75)]
    return case_when([f"{usage_percent} = 0", *band_conditions], PROMO_USAGE_BANDS)


def growth_trend(product_growth: str, category_growth: str) -> str:
    """Classify a product's growth relative to its category's."""
    growth_diff = f"{product_growth} - {category_growth}"
    return case_when(
        [
            f"{growth_diff} > {threshold}"
            for threshold in (TREND_MARGIN, 0, -TREND_MARGIN)
        ],
        GROWTH_TRENDS,
    )


def performance_class(
    product_growth: str, category_growth: str, percentile: str, purchase_count: str
) -> str:
    """Assign a product to a performance quadrant by revenue percentile and growth.

    A top seller is a star if it grows faster than its category, otherwise an anchor. A low-revenue product with
    enough purchases is rising if its growth is positive and at least twice its category's.
    """
    is_top_seller = f"{percentile} >= {TOP_PERCENTILE}"
    is_rising_candidate = f"{percentile} < {SMALL_PERCENTILE} AND {purchase_count} >= {RISING_MIN_PURCHASES}"
    return case_when(
        [
            f"{is_top_seller} AND {product_growth} > {category_growth}",
            f"{is_top_seller} AND {product_growth} <= {category_growth}",
            f"{is_rising_candidate} AND {product_growth} > 0 AND {product_growth} >= 2 * {category_growth}",
        ],
        PERFORMANCE_CLASSES,
    )
