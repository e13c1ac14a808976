"""Entry points for basket analysis and the customer models. ``data_dir`` contains raw feeds or a built warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.mining import affinity, churn, clusters, recommendations
from tillworks.models import tables as t
from tillworks.plans.lineage import Shop
from tillworks.settings import DEFAULTS


def product_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-occurrence count, confidence and lift of each co-purchased product pair."""
    return affinity.cooccurrence(Shop.reading(spark, data_dir)[t.LINE_FACT])


def bought_together_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-purchased products for each product."""
    return affinity.bought_together(
        *Shop.reading(spark, data_dir).read(t.LINE_FACT, t.ITEMS)
    )


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_purchases: int = 10, max_size: int = 4
) -> DataFrame:
    """Return sets of products that are frequently bought together, including as subsets of larger baskets."""
    return affinity.frequent_itemsets(
        Shop.reading(spark, data_dir)[t.LINE_FACT], min_purchases, max_size
    )


def basket_completion_rules(
    spark: SparkSession, data_dir: str, min_percent: float = 10
) -> DataFrame:
    """Return association rules that suggest an item at checkout, given up to three items already in the basket."""
    return affinity.completion_rules(
        Shop.reading(spark, data_dir)[t.LINE_FACT], min_percent=min_percent
    )


def copurchase_groups(
    spark: SparkSession, data_dir: str, min_purchases: int = 5, min_percent: float = 3
) -> DataFrame:
    """Group products by connected component in the co-purchase graph."""
    return affinity.copurchase_groups(
        Shop.reading(spark, data_dir)[t.LINE_FACT], min_purchases, min_percent
    )


def customer_recommendations(
    spark: SparkSession, data_dir: str, cut_off: date = date(2023, 12, 1)
) -> DataFrame:
    """Recommend five products each customer hasn't bought yet, based on orders before the cut-off."""
    return recommendations.recommend(
        Shop.reading(spark, data_dir)[t.LINE_FACT], cut_off
    )


def churn_risk_scores(
    spark: SparkSession, data_dir: str, as_of_date: date = DEFAULTS.as_of_date
) -> DataFrame:
    """Score each customer's risk of placing no order for 90 days, using the last 90 days as the holdout period."""
    return churn.score_churn_risk(
        Shop.reading(spark, data_dir)[t.PURCHASE_FACT], as_of_date
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and monetary value."""
    return clusters.customer_clusters(Shop.reading(spark, data_dir)[t.CUSTOMER_SUMMARY])
