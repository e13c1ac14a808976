"""Churn prediction: the probability that a customer places no order within a given horizon."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillworks.functions.times import date_literal
from tillworks.operators.frames import with_columns, aggregate_by
from tillworks.sources.scratch import materialize

# The last feature estimates how many orders the customer has missed, given their usual order frequency.
FEATURES = (
    "purchases_before",
    "days_idle",
    "days_known",
    "purchases_last_month",
    "purchases_last_quarter",
    "days_idle * purchases_before / (days_known - days_idle + 30)",
)


def score_churn_risk(
    purchases: DataFrame, as_of_date: date, horizon_days: int = 90
) -> DataFrame:
    """Score churn risk at a cut-off ``horizon_days`` before ``as_of_date``, alongside the observed outcome.

    A logistic regression is trained on a snapshot from one horizon earlier, whose labels were known by the
    cut-off. No data from the cut-off onward leaks into the scores, so ``churned`` is a valid holdout label.
    """
    cut_off = as_of_date - timedelta(days=horizon_days)
    customer_purchases = purchases.filter("customer_key IS NOT NULL")
    daily_orders = materialize(
        aggregate_by(
            customer_purchases, ["customer_key", "order_date"], orders="count(*)"
        )
    )
    training_set = materialize(
        build_customer_snapshot(
            daily_orders, cut_off - timedelta(days=horizon_days), horizon_days
        )
    )
    scoring_set = build_customer_snapshot(daily_orders, cut_off, horizon_days)

    num_examples, num_churned = training_set.selectExpr(
        "count(*)", "count_if(churned)"
    ).first()
    if 0 < num_churned < num_examples:
        estimator = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4)
        model = estimator.fit(
            with_columns(_with_features(training_set), label="double(churned)")
        )
        scored = model.transform(_with_features(scoring_set))
        scored = scored.withColumn(
            "churn_probability", vector_to_array(col("probability"))[1]
        )
    else:
        # Training requires both classes, so fall back to the Laplace-smoothed base rate.
        scored = with_columns(
            scoring_set,
            churn_probability=f"double({num_churned + 1}) / {num_examples + 2}",
        )
    return scored.selectExpr(
        "customer_key", "purchases_before", "days_idle", "churned", "churn_probability"
    )


def build_customer_snapshot(
    daily_orders: DataFrame, cut_off: date, horizon_days: int
) -> DataFrame:
    """Build point-in-time features and the churn label for every customer who ordered before the cut-off."""
    customers = aggregate_by(
        with_columns(
            daily_orders, age=f"datediff({date_literal(cut_off)}, order_date)"
        ),
        ["customer_key"],
        purchases_before="sum(IF(age > 0, orders, 0))",
        purchases_last_month="sum(IF(age BETWEEN 1 AND 30, orders, 0))",
        purchases_last_quarter="sum(IF(age BETWEEN 1 AND 90, orders, 0))",
        days_idle="min(age) FILTER (WHERE age > 0)",
        days_known="max(age)",
        churned=f"count_if(age <= 0 AND age > -{horizon_days}) = 0",
    )
    return customers.filter("purchases_before > 0")


def _with_features(customers: DataFrame) -> DataFrame:
    log_features = ", ".join(f"log1p({feature})" for feature in FEATURES)
    return customers.withColumn(
        "features", array_to_vector(expr(f"array({log_features})"))
    )
