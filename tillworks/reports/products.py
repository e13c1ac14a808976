"""Product performance reports. The grain is product-month, so a product can appear more than once."""

from pyspark.sql import DataFrame

from tillworks.functions import labels
from tillworks.functions.numbers import mean
from tillworks.models.tables import PRODUCT_MONTH_KEY
from tillworks.operators.frames import aggregate_by
from tillworks.operators.ranking import top_n

_TIEBREAK_COLUMNS = ("item_key", "year", "month", "item_category")
_GROWTH_RATE_COLUMNS = ("revenue_growth_mom_pct", "category_total_growth_pct")


def star_products(performance: DataFrame, limit: int = 10) -> DataFrame:
    """Return the star products with the highest cumulative revenue."""
    stars = _listed(
        performance,
        f"performance_category = '{labels.STAR}'",
        "revenue_till_date",
        "revenue_growth_mom_pct",
        "performance_category",
    )
    return top_n(stars, limit, by="revenue_till_date", ties=_TIEBREAK_COLUMNS)


def underperforming_categories(performance: DataFrame) -> DataFrame:
    """Return the revenue, average growth and count of underperforming products by category."""
    return aggregate_by(
        performance.filter(f"performance_category = '{labels.UNDERPERFORMER}'"),
        ["item_category"],
        total_revenue="sum(revenue)",
        avg_growth_rate=mean("revenue_growth_mom_pct"),
        underperforming_products="count(DISTINCT item_key)",
    )


def rising_trends(performance: DataFrame, limit: int = 10) -> DataFrame:
    """Return the fastest-growing low-revenue products that outperform their category."""
    rising = _listed(
        performance,
        f"performance_category = '{labels.RISING}'",
        "revenue",
        *_GROWTH_RATE_COLUMNS,
        "market_share_pct",
        "revenue_percentile",
    )
    return top_n(rising, limit, by="revenue_growth_mom_pct", ties=_TIEBREAK_COLUMNS)


def accelerating_products(performance: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top accelerating products by month-over-month revenue growth, as candidates for featuring."""
    accelerating = _listed(
        performance,
        f"growth_trend = '{labels.ACCELERATING}'",
        "revenue",
        *_GROWTH_RATE_COLUMNS,
        "growth_trend",
    )
    return top_n(
        accelerating, limit, by="revenue_growth_mom_pct", ties=_TIEBREAK_COLUMNS
    )


def top_sellers_losing_share(performance: DataFrame) -> DataFrame:
    """Return top sellers whose growth is well below their category's, as an early warning."""
    return _listed(
        performance,
        f"performance_category = '{labels.ANCHOR}' AND growth_trend = '{labels.DECLINING}'",
        "revenue_till_date",
        *_GROWTH_RATE_COLUMNS,
        "growth_trend",
        "performance_category",
    )


def _listed(performance: DataFrame, condition: str, *measures: str) -> DataFrame:
    return performance.filter(condition).selectExpr(
        *PRODUCT_MONTH_KEY, "item_name_en", *measures
    )
