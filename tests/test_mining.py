from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_same_rows, to_sorted_tuples
from tillworks.crosscheck import list_reference_queries
from tillworks.mining import affinity, churn, clusters, queries, recommendations
from tillworks.models import tables as t
from tillworks.plans.lineage import Shop

CUT_OFF = date(2023, 12, 1)


@pytest.mark.parametrize(
    "name", [name for name in list_reference_queries() if hasattr(queries, name)]
)
def test_basket_analysis_matches_reference_sql(spark, built, any_data, name):
    assert_same_rows(
        getattr(queries, name)(spark, built(any_data)), any_data.expected(name)
    )


def test_finds_frequent_itemsets_in_large_baskets(spark):
    shared_items = ["a", "b", "c", "d", "zz"]
    baskets = {
        f"p{n}": shared_items + [f"own{n}-{k}" for k in range(300)] for n in range(3)
    }
    lines = [
        (purchase, item) for purchase, items in baskets.items() for item in items
    ] + [("single", "a")]
    lines_df = spark.createDataFrame(lines, "purchase_key STRING, item_key STRING")
    assert to_sorted_tuples(
        affinity.frequent_itemsets(lines_df, min_purchases=3, max_size=4)
    ) == sorted(
        (",".join(itemset), size, 3, 0.75)
        for size in (2, 3, 4)
        for itemset in combinations(shared_items, size)
    )


def test_completion_rules_match_hand_computed_values(spark):
    baskets = ["abc", "abc", "ab", "a", "c", "d", "d", "d"]
    lines_df = spark.createDataFrame(
        [(str(n), item) for n, items in enumerate(baskets) for item in items],
        "purchase_key STRING, item_key STRING",
    )
    assert to_sorted_tuples(
        affinity.completion_rules(lines_df, min_purchases=2, max_size=3, min_percent=75)
    ) == [
        ("a", "b", 3, 0.75, 2.0),
        ("a,c", "b", 2, 1.0, 8 / 3),
        ("b", "a", 3, 1.0, 2.0),
        ("b,c", "a", 2, 1.0, 2.0),
    ]


def evaluate_recommendations(spark, dataset, data_dir: str) -> tuple[int, int, int]:
    """Assert that each recommendation list is complete and excludes previously purchased items.

    Return the number of customers who, from the cutoff onward, bought a recommended item,
    a popularity-baseline item and any candidate item, respectively.
    """
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    lines = dataset.expected("fact_purchase_line_items").filter(
        "customer_key IS NOT NULL"
    )
    for customer, item, order_date in lines.project(
        "customer_key, item_key, order_date"
    ).fetchall():
        (train_items if order_date < CUT_OFF else holdout_items)[customer].add(item)
    buyer_counts = Counter(item for items in train_items.values() for item in items)
    by_popularity = sorted(
        (item for item in buyer_counts if 2 * buyer_counts[item] <= len(train_items)),
        key=lambda i: (-buyer_counts[i], i),
    )

    recommended = defaultdict(list)
    for customer, *entry in to_sorted_tuples(
        queries.customer_recommendations(spark, data_dir)
    ):
        recommended[customer].append(entry)
    assert set(recommended) <= set(train_items)
    hits = baseline_hits = eligible = 0
    for customer, purchased in train_items.items():
        candidates = [item for item in by_popularity if item not in purchased]
        positions, items, scores = (
            zip(*recommended[customer]) if recommended[customer] else ((), (), ())
        )
        assert positions == tuple(range(1, min(5, len(candidates)) + 1))
        assert len(set(items) & set(candidates)) == len(items)
        assert list(scores) == sorted(scores, reverse=True)
        hits += bool(holdout_items[customer] & set(items))
        baseline_hits += bool(holdout_items[customer] & set(candidates[:5]))
        eligible += bool(holdout_items[customer] & set(candidates))
    return hits, baseline_hits, eligible


def test_recommendations_are_valid_and_comparable_to_baseline_on_holdout(
    spark, built, any_data
):
    hits, baseline_hits, _ = evaluate_recommendations(spark, any_data, built(any_data))
    if baseline_hits >= 50:
        assert hits >= 0.9 * baseline_hits


def test_recommendations_outperform_popularity_baseline_on_large_dataset(
    spark, large_data
):
    hits, baseline_hits, eligible = evaluate_recommendations(
        spark, large_data, large_data.path
    )
    assert eligible >= 1000 and hits >= 1.1 * baseline_hits


def test_recommendations_prefer_affinity_over_popularity_without_data_leakage(spark):
    train_date = date(2023, 1, 1)
    holdout_date = date(2023, 12, 1)
    orders = [(f"fan{n}", train_date, ["tea", "honey"]) for n in range(3)] + [
        (f"c{n}", train_date, ["cola"]) for n in range(5)
    ]
    orders += [
        ("ada", train_date, ["tea"]),
        ("bo", train_date, ["gum"]),
        *[("bo", holdout_date, ["tea", "gum"])] * 9,
    ]
    lines_df = spark.createDataFrame(
        [
            (str(n), customer, day, item)
            for n, (customer, day, items) in enumerate(orders)
            for item in items
        ],
        "purchase_key STRING, customer_key STRING, order_date DATE, item_key STRING",
    )
    result_df = recommendations.recommend(lines_df, CUT_OFF).where(
        "customer_key = 'ada'"
    )
    assert to_sorted_tuples(result_df, "position", "item_key") == [
        (1, "honey"),
        (2, "cola"),
        (3, "gum"),
    ]


def test_all_co_purchased_items_have_positive_scores(spark):
    bulk_lines = [
        (f"order{n}", "wholesaler", f"item{item:03}")
        for n in range(2)
        for item in range(300)
    ]
    single_item_lines = [(f"single{n}", f"c{n}", f"item{n:03}") for n in range(4)]
    lines_df = spark.createDataFrame(
        bulk_lines + single_item_lines,
        "purchase_key STRING, customer_key STRING, item_key STRING",
    )
    result_df = recommendations.recommend(
        lines_df.selectExpr("*", "DATE'2023-01-01' AS order_date"), CUT_OFF, count=2000
    )
    assert to_sorted_tuples(
        result_df.where("customer_key = 'c0'"), "item_key", "score > 0"
    ) == [(f"item{n:03}", True) for n in range(1, 300)]


def test_churn_scores_cover_all_customers_with_prior_purchases(spark, built, any_data):
    expected = (
        any_data.expected("fact_purchases")
        .filter("customer_key IS NOT NULL")
        .project("customer_key, DATE '2023-11-03' - order_date AS age")
        .aggregate(
            "customer_key, count(*) FILTER (age > 0) AS purchases_before, "
            "(min(age) FILTER (age > 0))::INTEGER AS days_idle, count(*) FILTER (age BETWEEN -89 AND 0) = 0 AS churned"
        )
        .filter("purchases_before > 0")
    )
    scores_df = queries.churn_risk_scores(spark, built(any_data))
    assert_same_rows(
        scores_df.where("churn_probability BETWEEN 0 AND 1").drop("churn_probability"),
        expected,
    )


def test_churn_scores_predict_holdout_quarter_without_data_leakage(
    spark, built, shop_data
):
    purchases_df = Shop.reading(spark, built(shop_data))[t.PURCHASE_FACT]

    def get_labels_and_scores(df):
        scores = to_sorted_tuples(
            churn.score_churn_risk(df, date(2024, 2, 1)),
            "customer_key",
            "churned",
            "churn_probability",
        )
        return (np.array(column) for column in list(zip(*scores))[1:])

    churned, risk = get_labels_and_scores(purchases_df)
    assert (risk[churned][:, None] > risk[~churned]).mean() > 0.9
    assert ((risk - churned) ** 2).mean() < churned.var() / 2
    _, risk_without_holdout = get_labels_and_scores(
        purchases_df.where("order_date < DATE'2023-11-03'")
    )
    assert risk_without_holdout == pytest.approx(risk, abs=1e-6)


def test_clusters_are_compact_and_ordered_by_customer_value(spark, built, shop_data):
    customers = (
        queries.customer_clusters(spark, built(shop_data))
        .toPandas()
        .set_index("customer_key")
        .sort_index()
    )
    summary = (
        shop_data.expected("mart_customer_summary").filter("total_purchases > 0").df()
    )
    summary = summary.set_index("customer_key").sort_index()
    features = customers[list(clusters.FEATURE_COLUMNS)]
    log_features = np.log1p(
        summary[list(clusters.FEATURE_COLUMNS.values())].clip(lower=0)
    )
    assert features.to_numpy() == pytest.approx(
        ((log_features - log_features.mean()) / log_features.std(ddof=0)).to_numpy()
    )

    centroids = features.groupby(customers.cluster_id).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.value_z.is_monotonic_increasing
    )
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (nearest_centroid == customers.cluster_id).mean() > 0.95

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert compute_inertia(customers.cluster_id) < compute_inertia(
        summary.customer_value_segment
    )


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 5])
def test_duplicate_feature_vectors_produce_no_empty_clusters(spark, distinct_points):
    summary_df = spark.range(300 if distinct_points else 0).selectExpr(
        "string(id) AS customer_key",
        "7 AS days_since_last_purchase",
        "3 AS total_purchases",
        f"IF(id < {distinct_points}, id * 10, 0) AS total_revenue",
    )
    assignments = to_sorted_tuples(
        clusters.customer_clusters(summary_df), "value_z", "cluster_id", "recency_z"
    )
    cluster_ids = [cluster_id for _, cluster_id, _ in assignments]
    assert cluster_ids == sorted(cluster_ids) and set(cluster_ids) == set(
        range(min(distinct_points, 4))
    )
    assert all(recency == 0 for *_, recency in assignments)
