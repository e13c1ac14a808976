"""Market basket analysis. Counts are exact and cover baskets of every size."""

from pyspark.sql import DataFrame

from tillworks.operators.components import connected_components
from tillworks.operators.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillworks.operators.joins import lookup
from tillworks.operators.pairs import explode_pairs
from tillworks.operators.ranking import top_n_per_group
from tillworks.operators.sieve import split_by_candidate_keys
from tillworks.sources.scratch import materialize


def distinct_baskets(lines: DataFrame) -> DataFrame:
    """Return each distinct sorted set of ``items`` with its ``purchases`` count and a numeric ``basket`` ID.

    Most purchases repeat a few common sets, so deduplicating lets downstream steps process each set once.
    The result is materialized.
    """
    partitioned_lines = lines.repartition("purchase_key")
    purchases = aggregate_by(
        partitioned_lines, ["purchase_key"], items="sort_array(collect_list(item_key))"
    )
    baskets = aggregate_by(purchases, ["items"], purchases="count(*)")
    return materialize(with_columns(baskets, basket="monotonically_increasing_id()"))


def item_counts(baskets: DataFrame) -> DataFrame:
    """Count the ``purchases`` that contain each ``item_key``."""
    return aggregate_by(
        with_columns(baskets, item_key="explode(items)"),
        ["item_key"],
        purchases="sum(purchases)",
    )


def pair_counts(
    baskets: DataFrame, min_purchases: int = 1, **measures: str
) -> DataFrame:
    """For each pair ``item_a < item_b``, count the purchases containing both items and those containing each item.

    ``measures`` are additional aggregates over the baskets that contain both items.
    """
    pairs = aggregate_by(
        explode_pairs(baskets.drop("basket"), "items"),
        ["first AS item_a", "second AS item_b"],
        pair_purchases="sum(purchases)",
        **measures,
    ).filter(f"pair_purchases >= {min_purchases}")
    counts = item_counts(baskets)
    for side in "ab":
        pairs = lookup(
            pairs, counts.toDF(f"item_{side}", f"purchases_{side}"), [f"item_{side}"]
        )
    return pairs.selectExpr(
        "item_a", "item_b", "pair_purchases", "purchases_a", "purchases_b", *measures
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Expand each pair into two rows, one per direction, keyed by ``item_key`` and ``partner``."""
    struct_exprs = (
        f"struct(item_{side} AS item_key, purchases_{side} AS purchases, "
        f"item_{partner_side} AS partner, purchases_{partner_side} AS partner_purchases)"
        for side, partner_side in ("ab", "ba")
    )
    return pairs.selectExpr(
        f"inline(array({', '.join(struct_exprs)}))",
        "* EXCEPT (item_a, item_b, purchases_a, purchases_b)",
    )


def cooccurrence(lines: DataFrame) -> DataFrame:
    """Return every co-purchased item pair with its lift and its confidence in both directions."""
    baskets = distinct_baskets(lines)
    return with_columns(
        pair_counts(baskets),
        confidence_a_to_b="pair_purchases / purchases_a",
        confidence_b_to_a="pair_purchases / purchases_b",
        lift=f"double(pair_purchases) * {_count_purchases(baskets)} / (double(purchases_a) * purchases_b)",
    )


def bought_together(lines: DataFrame, items: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` most frequently co-purchased items for each item, with their current names."""
    top_pairs = top_n_per_group(
        symmetrize_pairs(pair_counts(distinct_baskets(lines))),
        count,
        "item_key",
        "pair_purchases DESC, partner",
    )
    current_names = project(
        items.filter("is_current"), partner="item_key", recommended_name="item_name_en"
    )
    return project(
        lookup(top_pairs, current_names, ["partner"]),
        "item_key",
        "position",
        "partner AS recommended_item_key",
        "recommended_name",
        "pair_purchases",
        confidence="pair_purchases / purchases",
    )


def frequent_sets(baskets: DataFrame, min_purchases: int, max_size: int) -> DataFrame:
    """Return all sorted sets of up to ``max_size`` ``items`` whose ``purchase_count`` is at least ``min_purchases``.

    As in Apriori, itemsets grow by one item per pass. Candidates are generated per basket by joining two frequent
    itemsets that it contains and that differ only in their last item, which avoids enumerating every subset of a
    large basket. During the passes, items are encoded as numeric IDs, which are much cheaper to shuffle than keys.
    """
    itemset_columns = ["stem", "tip"]
    frequent_items = item_counts(baskets).filter(f"purchases >= {min_purchases}")
    indexed_items = materialize(
        project(
            frequent_items,
            "item_key",
            purchase_count="purchases",
            tip="monotonically_increasing_id()",
        )
    )
    item_ids = indexed_items.select("item_key", "tip")
    empty_prefix = "CAST(array() AS ARRAY<BIGINT>)"
    basket_items = project(
        baskets.filter("size(items) > 1"),
        "basket",
        "purchases",
        item_key="explode(items)",
    )
    basket_itemsets = with_columns(
        lookup(basket_items, item_ids, ["item_key"], "inner"), stem=empty_prefix
    )
    frequent_by_size = [
        project(indexed_items, "tip", "purchase_count", stem=empty_prefix)
    ]
    for _ in range(1, max_size):
        prefix_groups = aggregate_by(
            basket_itemsets,
            ["basket", "purchases", "stem"],
            tips="sort_array(collect_list(tip))",
        )
        suffix_pairs = explode_pairs(
            materialize(prefix_groups.filter("size(tips) > 1")), "tips"
        )
        candidates = project(
            suffix_pairs,
            "basket",
            "purchases",
            stem="array_append(stem, first)",
            tip="second",
        )
        candidate_counts = aggregate_by(
            candidates, itemset_columns, purchase_count="sum(purchases)"
        )
        frequent_by_size.append(
            materialize(candidate_counts.filter(f"purchase_count >= {min_purchases}"))
        )
        prefiltered, _ = split_by_candidate_keys(
            candidates, frequent_by_size[-1].select(*itemset_columns)
        )
        basket_itemsets = prefiltered.join(
            frequent_by_size[-1], itemset_columns, "semi"
        )
    encoded_itemsets = project(
        union_by_name(frequent_by_size),
        "purchase_count",
        tips="array_append(stem, tip)",
    )
    decoded_items = lookup(
        with_columns(encoded_itemsets, tip="explode(tips)"), item_ids, ["tip"], "inner"
    )
    itemsets = aggregate_by(
        decoded_items,
        ["tips", "purchase_count"],
        items="sort_array(collect_list(item_key))",
    )
    return materialize(itemsets.drop("tips"))


def frequent_itemsets(
    lines: DataFrame, min_purchases: int = 10, max_size: int = 4
) -> DataFrame:
    """Return all itemsets of two to ``max_size`` items that occur in at least ``min_purchases`` purchases."""
    baskets = distinct_baskets(lines)
    return project(
        frequent_sets(baskets, min_purchases, max_size).filter("size(items) > 1"),
        "array_join(items, ',') AS item_keys_list",
        "size(items) AS set_size",
        "purchase_count",
        support=f"purchase_count / {_count_purchases(baskets)}",
    )


def completion_rules(
    lines: DataFrame,
    min_purchases: int = 10,
    max_size: int = 4,
    min_percent: float = 10,
) -> DataFrame:
    """Return association rules with a confidence of at least ``min_percent`` percent.

    Each frequent itemset yields one rule per item, with that item as the consequent. ``lift`` is the confidence
    divided by the consequent's overall support; a best seller has high confidence for any antecedent, but lift near 1.
    """
    baskets = distinct_baskets(lines)
    itemsets = frequent_sets(baskets, min_purchases, max_size)
    rules = project(
        with_columns(itemsets.filter("size(items) > 1"), item_key="explode(items)"),
        "item_key",
        "purchase_count",
        given="array_remove(items, item_key)",
    )
    antecedents = project(itemsets, given="items", given_purchases="purchase_count")
    strong_rules = lookup(rules, antecedents, ["given"]).filter(
        f"100 * purchase_count >= {min_percent} * given_purchases"
    )
    return project(
        lookup(strong_rules, item_counts(baskets), ["item_key"]),
        "array_join(given, ',') AS given_item_keys",
        "item_key AS added_item_key",
        "purchase_count",
        confidence="purchase_count / given_purchases",
        lift=f"double(purchase_count) * {_count_purchases(baskets)} / (double(given_purchases) * purchases)",
    )


def copurchase_groups(
    lines: DataFrame, min_purchases: int = 5, min_percent: float = 3
) -> DataFrame:
    """Assign every item to its connected component in the co-purchase graph.

    Two items share an edge if at least ``min_purchases`` purchases contain both and their Jaccard similarity
    is at least ``min_percent`` percent. Each group is identified by its smallest item key.
    """
    baskets = distinct_baskets(lines)
    jaccard_filter = f"100 * pair_purchases >= {min_percent} * (purchases_a + purchases_b - pair_purchases)"
    edges = materialize(pair_counts(baskets, min_purchases).filter(jaccard_filter))
    degrees = aggregate_by(symmetrize_pairs(edges), ["item_key"], links="count(*)")
    components = connected_components(edges, "item_a", "item_b").withColumnRenamed(
        "node", "item_key"
    )
    components_with_size = lookup(
        components,
        aggregate_by(components, ["component"], members="count(*)"),
        ["component"],
    )
    return project(
        item_counts(baskets)
        .join(components_with_size, "item_key", "left")
        .join(degrees, "item_key", "left"),
        "item_key",
        group_key="coalesce(component, item_key)",
        group_size="coalesce(members, 1)",
        link_count="coalesce(links, 0)",
    )


def _count_purchases(baskets: DataFrame) -> int:
    return baskets.selectExpr("coalesce(sum(purchases), 0)").first()[0]
