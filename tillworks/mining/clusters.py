"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from tillworks.operators.frames import project, aggregate_by
from tillworks.sources.scratch import materialize

# Maps each feature to its source column in the customer mart.
FEATURE_COLUMNS = {
    "recency_z": "days_since_last_purchase",
    "frequency_z": "total_purchases",
    "value_z": "total_revenue",
}

MAX_ATTEMPTS = 5


def standardize_customers(summary: DataFrame) -> DataFrame:
    """Return customers with purchases, with each feature log-transformed and scaled to zero mean and unit variance."""
    log_features = {
        feature: f"log1p(greatest({column}, 0))"
        for feature, column in FEATURE_COLUMNS.items()
    }
    buyers = materialize(
        project(summary.filter("total_purchases > 0"), "customer_key", **log_features)
    )
    feature_stats = buyers.selectExpr(
        *(
            f"array(avg({feature}), IF(min({feature}) < max({feature}), stddev_pop({feature}), 0))"
            for feature in FEATURE_COLUMNS
        )
    ).first()
    return project(
        buyers,
        "customer_key",
        **{
            feature: f"({feature} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
            for feature, (mean, stddev) in zip(
                FEATURE_COLUMNS, feature_stats, strict=True
            )
        },
    )


def customer_clusters(
    summary: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster customers with purchases using k-means. Clusters are numbered from 0 by ascending mean ``value_z``.

    The model is trained on distinct points weighted by customer count, so duplicate points can't be chosen
    as more than one initial centroid.
    """
    customers = standardize_customers(summary)
    points = materialize(aggregate_by(customers, FEATURE_COLUMNS, customers="count(*)"))
    if points.count() <= num_clusters:
        point_clusters = project(
            points,
            *FEATURE_COLUMNS,
            cluster_id="rank() OVER (ORDER BY value_z, frequency_z, recency_z) - 1",
        )
        return customers.join(point_clusters, list(FEATURE_COLUMNS)).selectExpr(
            "customer_key", *FEATURE_COLUMNS, "cluster_id"
        )

    model = _fit_kmeans(_with_features(points), num_clusters, seed)
    cluster_means = aggregate_by(
        model.transform(_with_features(points)),
        ["prediction"],
        mean_value="sum(customers * value_z) / sum(customers)",
    )
    cluster_ids = project(
        cluster_means,
        "prediction",
        cluster_id="rank() OVER (ORDER BY mean_value, prediction) - 1",
    )
    assignments = model.transform(_with_features(customers)).join(
        cluster_ids, "prediction"
    )
    return assignments.selectExpr("customer_key", *FEATURE_COLUMNS, "cluster_id")


def _fit_kmeans(points: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed and more init steps if initialization samples too few centroids."""
    for attempt in range(MAX_ATTEMPTS):
        estimator = KMeans(
            k=num_clusters,
            weightCol="customers",
            seed=seed + attempt,
            initSteps=2 << attempt,
            tol=1e-3,
        )
        model = estimator.setMaxIter(30).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(f"k-means left a cluster empty in {MAX_ATTEMPTS} attempts")


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*FEATURE_COLUMNS)))
