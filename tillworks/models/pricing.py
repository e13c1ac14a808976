"""Point-in-time item pricing.

Item versions and promotions are first combined on the dimension side into one non-overlapping timeline. Purchase
lines then need a single range join, which can't fan out no matter how many promotions overlap.
"""

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import date_literal, to_local_date, start_of_day
from tillworks.operators.dedup import ascending_sort_key
from tillworks.operators.frames import with_columns, project, union_by_name
from tillworks.operators.intervals import (
    CHANGES_PER_SLICE,
    DayGrid,
    find_skewed_cells,
    interval_join,
    resolve_overlaps,
)
from tillworks.operators.joins import BROADCAST_LIMIT_BYTES, row_size_expr
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.scratch import materialize

VERSION_COLUMNS = """
    item_name_en item_category brand_name product_price_incl_vat product_price_excl_vat vat_rate_percent
    currency weight_grams
""".split()

_ID_COLUMNS = "purchase_key customer_key item_key log_item_id".split()
_VERSION_KEY_COLUMNS = "log_item_id item_key valid_from valid_to is_current".split()
_PROMOTION_COLUMNS = (
    "promo_type discount_percentage promo_start_date promo_end_date".split()
)
_PROMOTION_STRUCT = f"struct({', '.join(_PROMOTION_COLUMNS)})"
_PROMOTION_PRIORITY_ORDER = ascending_sort_key(
    "-bigint(discount_percentage)", "promo_start_date", "promo_end_date", "promo_type"
)

# The discount applies to the net price, and VAT is charged on the discounted amount.
_DISCOUNTED_PRICE = "try_multiply(product_price_excl_vat * (100L - promo_discount_percentage), (100L + vat_rate_percent) * 0.0001)"


@dataclass(frozen=True)
class PriceTimeline:
    """Price history of every item, prepared for a range join with purchase lines.

    ``stretches`` has one row per item and interval ``[price_from, price_to)`` within one grid cell, with one item
    version and at most one promotion. Its ``price_paid`` is the unrounded unit price. If the timeline is known to
    be small, ``strategy`` is 'broadcast' and lines are priced without a shuffle.
    """

    stretches: DataFrame
    crowded: DataFrame
    grid: DayGrid
    strategy: str

    def stored(self) -> "PriceTimeline":
        """Return a copy with the price intervals materialized for reuse."""
        return replace(self, stretches=materialize(self.stretches))

    def attach(self, lines: DataFrame, how: str = "inner") -> DataFrame:
        """Join each line to the price interval containing its order time. ``how="left"`` keeps unmatched lines."""
        return interval_join(
            lines.drop(
                *(column for column in self.stretches.columns if column != "item_key")
            ),
            self.stretches,
            key="item_key",
            at="time_order_received_utc",
            start="price_from",
            end="price_to",
            grid=self.grid,
            how=how,
            crowded=self.crowded,
            strategy=self.strategy,
            ids=() if self.strategy == "broadcast" else _ID_COLUMNS,
        )


def build_range_join_grid(settings: Settings) -> DayGrid:
    """Build the grid for time range joins, with regular cells covering the whole calendar."""
    return DayGrid(
        settings.calendar_start,
        max(settings.calendar_end, settings.as_of_date),
        settings.time_zone,
    )


def build_price_timeline(
    items: DataFrame,
    promotions: DataFrame,
    settings: Settings = DEFAULTS,
    since: date | None = None,
) -> PriceTimeline:
    """Combine item versions and promotions into a timeline. Where promotions overlap, the highest discount applies.

    With ``since``, earlier history is filtered out, so only orders on or after that date can be priced.

    Eagerly materializes the catalog and collects its statistics. The grid's regular cells end at its last change.
    """
    grid = build_range_join_grid(settings)
    if since:
        grid = replace(grid, first_day=max(grid.first_day, since))
        items = items.filter(
            f"valid_to > {start_of_day(date_literal(since), grid.zone)}"
        )
        promotions = promotions.filter(f"promo_end_date > {date_literal(since)}")
    versions = items.filter("valid_from < valid_to").select(
        *_VERSION_KEY_COLUMNS, *VERSION_COLUMNS
    )
    catalog = materialize(
        union_by_name([versions, promotions.select("item_key", *_PROMOTION_COLUMNS)])
    )
    [stats] = project(catalog, **_catalog_stats_exprs(catalog, grid)).collect()

    versions = catalog.filter("valid_from IS NOT NULL").drop(*_PROMOTION_COLUMNS)
    grid = replace(
        grid, last_day=grid.first_day + timedelta(days=stats["changing_days"])
    )
    skewed_cells = find_skewed_cells(versions, "item_key", "valid_from", grid)
    return PriceTimeline(
        _build_price_intervals(versions, catalog, grid),
        (
            skewed_cells.hint("broadcast")
            if stats["crowded_bytes"] <= BROADCAST_LIMIT_BYTES
            else skewed_cells
        ),
        grid,
        "broadcast" if stats["timeline_bytes"] <= BROADCAST_LIMIT_BYTES else "merge",
    )


def _catalog_stats_exprs(entries: DataFrame, grid: DayGrid) -> dict[str, str]:
    """Return aggregate expressions for the last change's day offset in the grid and upper bounds on broadcast sizes.

    A version produces one interval per cell it overlaps, plus one for each promotion start or end within it
    and one for each slice boundary. A skewed cell has one slice boundary per ``CHANGES_PER_SLICE`` versions.
    """
    start_date = f"coalesce({to_local_date('valid_from', grid.zone)}, promo_start_date)"
    cell_count = f"{grid.cell(to_local_date('valid_to', grid.zone))} - {grid.cell(start_date)} + 1"
    row_size = row_size_expr(entries)
    split_count = (
        f"2 * count(promo_start_date) + count(valid_from) DIV {CHANGES_PER_SLICE}"
    )
    agg_exprs = {
        "changing_days": (
            f"max(IF({start_date} <= {date_literal(grid.last_day)}, datediff({start_date}, {date_literal(grid.first_day)}), 0))"
        ),
        "crowded_bytes": "2 * count(valid_from)",
        "timeline_bytes": f"sum(nvl2(valid_from, {row_size} * ({cell_count}), 0)) + max({row_size}) * ({split_count})",
    }
    return {name: f"coalesce({expr}, 0)" for name, expr in agg_exprs.items()}


def _build_price_intervals(
    items: DataFrame, promotions: DataFrame, grid: DayGrid
) -> DataFrame:
    resolved_promotions = resolve_overlaps(
        promotions,
        "item_key",
        "promo_start_date",
        "promo_end_date",
        _PROMOTION_STRUCT,
        _PROMOTION_PRIORITY_ORDER,
        grid,
    )
    promotion_intervals = project(
        resolved_promotions,
        "winner",
        offer_item="item_key",
        offer_cell="cell",
        offer_from=start_of_day("stretch_from", grid.zone),
        offer_to=start_of_day("stretch_to", grid.zone),
    )
    versions = with_columns(items, cell=grid.cells_of_times("valid_from", "valid_to"))
    # The null-safe comparison forces a shuffle of both sides, so Spark can split a hot item's skewed partition.
    join_condition = "item_key = offer_item AND cell <=> offer_cell AND valid_from < offer_to AND offer_from < valid_to"
    timeline = project(
        versions.join(promotion_intervals, F.expr(join_condition), "left"),
        "item_key",
        "log_item_id",
        *VERSION_COLUMNS,
        price_from=f"greatest(valid_from, coalesce(offer_from, {start_of_day(grid.start('cell'), grid.zone)}))",
        price_to=f"least(valid_to, coalesce(offer_to, {start_of_day(grid.start('cell + 1'), grid.zone)}))",
        item_is_current="is_current",
        is_on_promotion="winner IS NOT NULL",
        promo_type="winner.promo_type",
        promo_discount_percentage="winner.discount_percentage",
        promo_start_date="winner.promo_start_date",
        promo_end_date="winner.promo_end_date",
    )
    return with_columns(
        timeline,
        price_paid=f"IF(is_on_promotion, {_DISCOUNTED_PRICE}, product_price_incl_vat)",
    )
