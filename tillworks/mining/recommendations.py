"""Item-to-item collaborative filtering to recommend products that a customer hasn't bought yet."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillworks.functions.times import date_literal
from tillworks.mining import affinity
from tillworks.mining.votes import score_top_items
from tillworks.operators.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillworks.operators.joins import lookup
from tillworks.operators.ranking import top_n_per_group, with_rank
from tillworks.sources.scratch import materialize

TRIAL_WINDOW = timedelta(days=90)

# Long candidate lists are exploded in blocks of this many ranks.
_BLOCK_SIZE = 1024


def recommend(lines: DataFrame, cut_off: date, count: int = 5) -> DataFrame:
    """Return the top ``count`` unpurchased items for every customer who ordered before the cut-off.

    Lines from the cut-off onward are ignored. Each purchased item adds to its neighbours' scores, weighted by how
    often the customer bought it. All other candidates score 0 and are ranked by popularity, so a customer gets
    fewer than ``count`` items only if there are too few candidates. Items bought by more than half of all
    customers neither contribute to scores nor are recommended.
    """
    eligible_lines = lines.filter(
        f"customer_key IS NOT NULL AND order_date < {date_literal(cut_off)}"
    )
    training_set = materialize(
        eligible_lines.selectExpr(
            "purchase_key", "customer_key", "item_key", "order_date"
        )
    )
    customer_items = materialize(
        aggregate_by(
            training_set,
            ["customer_key", "item_key"],
            times="count(*)",
            since="min(order_date)",
        )
    )
    catalog = _get_candidate_items(customer_items, cut_off)
    history = materialize(
        lookup(customer_items, catalog, ["item_key"]).selectExpr(
            "customer_key", "rank", "times"
        )
    )

    # From here on, items are identified by popularity rank, which is much cheaper to shuffle than the item key.
    neighbours = materialize(_compute_item_neighbours(training_set, catalog))
    weighted_history = project(
        history.filter("rank IS NOT NULL"),
        "customer_key",
        "rank",
        strength="ln(1 + times)",
    )
    item_scores = score_top_items(weighted_history, neighbours, count)
    # A customer's `count` most popular unpurchased items always rank within the top (items purchased + `count`).
    rank_limits = aggregate_by(
        history, ["customer_key"], depth=f"count(rank) + {count}"
    )
    blocks = with_columns(
        rank_limits, first=f"explode(sequence(1L, depth, {_BLOCK_SIZE}L))"
    )
    popular_items = project(
        blocks,
        "customer_key",
        rank=f"explode(sequence(first, least(first + {_BLOCK_SIZE - 1}, depth)))",
    )

    candidates = aggregate_by(
        union_by_name([item_scores, popular_items, history]),
        ["customer_key", "rank"],
        score="coalesce(sum(vote), 0) / 1e9",
        tried="count(times) > 0",
    )
    top_items = top_n_per_group(
        candidates.filter("NOT tried"), count, "customer_key", "score DESC, rank"
    )
    return lookup(top_items, catalog, ["rank"], "inner").selectExpr(
        "customer_key", "position", "item_key", "score"
    )


def _get_candidate_items(customer_items: DataFrame, cut_off: date) -> DataFrame:
    """Return items bought by at most half of all customers, with their rank by buyer count and recent trial rate."""
    num_customers = customer_items.selectExpr("count(DISTINCT customer_key)").first()[0]
    item_stats = aggregate_by(
        customer_items,
        ["item_key"],
        buyers="count(*)",
        newcomers=f"count_if(since >= {date_literal(cut_off - TRIAL_WINDOW)})",
    )
    candidates = with_columns(
        item_stats.filter(f"2 * buyers <= {num_customers}"),
        trial_rate=f"(newcomers + 1) / ({num_customers} - buyers + newcomers + 1)",
    )
    return with_rank(candidates, "buyers", ["item_key"], "rank")


def _compute_item_neighbours(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each item's co-purchased neighbours, weighted by cosine similarity and the neighbour's trial rate.

    Each item's contribution is split equally among the other items in its basket, which down-weights bulk orders.
    """
    encoded_lines = project(
        lookup(lines, catalog, ["item_key"], "inner"), "purchase_key", item_key="rank"
    )
    pairs = affinity.pair_counts(
        with_columns(
            affinity.distinct_baskets(encoded_lines), others="size(items) - 1"
        ),
        millionths="sum(purchases * ceil(1e6 / others))",
    )
    similarities = with_columns(
        affinity.symmetrize_pairs(pairs),
        likeness="millionths / 1e6 / sqrt(double(purchases) * partner_purchases)",
    )
    with_trial_rates = lookup(
        similarities, project(catalog, "trial_rate", partner="rank"), ["partner"]
    )
    return project(
        with_trial_rates,
        rank="item_key",
        partner_rank="partner",
        weight="likeness * sqrt(trial_rate)",
    )
