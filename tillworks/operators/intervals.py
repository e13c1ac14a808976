"""Half-open validity intervals: construction from a change log, overlap resolution and range joins."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DateType

from tillworks.functions.times import date_literal, to_local_date
from tillworks.operators.frames import with_columns, project, aggregate_by
from tillworks.operators.ids import pack_ids, unpack_ids

OPEN_END = "TIMESTAMP_LTZ'9999-12-31 00:00:00Z'"

CHANGES_PER_SLICE = 32

# Sentinel dates before and after every date with a four-digit year.
_FAR_PAST = "date_from_unix_date(-1000000)"
_FAR_FUTURE = "date_from_unix_date(3000000)"


@dataclass(frozen=True)
class DayGrid:
    """Bins dates into cells of ``width`` days so that a range join can run as an equi-join.

    Dates before ``first_day`` share an underflow cell, and dates well after ``last_day`` share an overflow cell. This
    bounds the number of cells for open-ended intervals and outlier dates. The grid affects performance only.
    """

    first_day: date
    last_day: date
    zone: str = "UTC"
    width: int = 32

    @property
    def last_cell(self) -> int:
        return max((self.last_day - self.first_day).days, 0) // self.width + 1

    def cell(self, date_expr: str) -> str:
        """Return a SQL expression for the cell index of a date."""
        raw_index = f"floor(datediff({date_expr}, {date_literal(self.first_day)}) / {self.width})"
        return f"int(greatest(-1, least({self.last_cell}, {raw_index})))"

    def cells(self, first_day: str, last_day: str) -> str:
        """Return a SQL expression that explodes an inclusive date range into cell indexes."""
        return f"explode(sequence({self.cell(first_day)}, {self.cell(last_day)}))"

    def cells_of_times(self, start: str, end: str) -> str:
        """Return a SQL expression that explodes a half-open timestamp interval into cell indexes."""
        return self.cells(
            to_local_date(start, self.zone),
            to_local_date(f"timestamp_micros(unix_micros({end}) - 1)", self.zone),
        )

    def start(self, cell: str) -> str:
        """Return a SQL expression for a cell's start date, using sentinels below cell 0 and past the last cell."""
        start_date = (
            f"date_add({date_literal(self.first_day)}, ({cell}) * {self.width})"
        )
        return f"IF({cell} < 0, {_FAR_PAST}, IF({cell} > {self.last_cell}, {_FAR_FUTURE}, {start_date}))"


def add_validity_intervals(
    changes: DataFrame, key: str, time_column: str, tiebreak: str
) -> DataFrame:
    """Add the SCD Type 2 columns ``valid_from``, ``valid_to`` and ``is_current`` to a change log.

    Each row is valid until the next change for its key. Two window passes avoid sorting a key's full history, or even
    a full day of it, in one task. The first finds the next change within each minute. The second uses only the last
    change of each minute to look up the first timestamp in the key's next populated minute.
    """
    minute_window = f"PARTITION BY {key}, _minute ORDER BY {time_column}, {tiebreak}"
    with_next_in_minute = with_columns(
        with_columns(changes, _minute=f"floor(unix_seconds({time_column}) / 60)"),
        _next=f"lead({time_column}) OVER ({minute_window})",
        _opens=f"first({time_column}) OVER ({minute_window})",
    )
    cross_minute_window = (
        f"PARTITION BY {key}, IF(_next IS NULL, NULL, _minute) ORDER BY {time_column}"
    )
    with_next_change = with_columns(
        with_next_in_minute,
        _next=f"coalesce(_next, lead(_opens) OVER ({cross_minute_window}))",
    )
    intervals = with_columns(
        with_next_change,
        valid_from=time_column,
        valid_to=f"coalesce(_next, {OPEN_END})",
        is_current="_next IS NULL",
    )
    return intervals.drop("_minute", "_opens", "_next")


def resolve_overlaps(
    intervals: DataFrame,
    key: str,
    start: str,
    end: str,
    value: str,
    order_by: str,
    grid: DayGrid,
) -> DataFrame:
    """Split overlapping date intervals into disjoint segments, choosing the lowest ``order_by`` interval in each.

    Returns ``key``, ``cell``, ``stretch_from``, ``stretch_to`` and the chosen interval's ``value`` as ``winner``. The
    segments fully cover every cell that a key's intervals overlap, with a null ``winner`` where none is active.

    Intervals are clipped to each cell and deduplicated by date range before ``collect_list``, so the number of
    candidates per cell is bounded by the days in the cell rather than by the number of intervals.
    """
    binned_intervals = with_columns(
        intervals.filter(f"{start} < {end}"),
        cell=grid.cells(start, f"date_sub({end}, 1)"),
    )
    cell_start = grid.start("cell")
    cell_end = grid.start("cell + 1")
    best_per_range = aggregate_by(
        with_columns(
            binned_intervals,
            opens=f"greatest({start}, {cell_start})",
            closes=f"least({end}, {cell_end})",
        ),
        [key, "cell", "opens", "closes"],
        best=f"min(named_struct('rank', {order_by}, 'value', {value}))",
    )
    candidates_per_cell = aggregate_by(
        best_per_range,
        [key, "cell"],
        rivals="collect_list(struct(best, opens, closes))",
    )
    with_boundaries = with_columns(
        candidates_per_cell,
        cuts=f"sort_array(array_distinct(concat(array({cell_start}, {cell_end}), rivals.opens, rivals.closes)))",
    )
    segments_expr = """
        inline(transform(slice(cuts, 1, size(cuts) - 1), (day, place) -> named_struct(
            'stretch_from', day,
            'stretch_to', cuts[place + 1],
            'winner', array_min(filter(rivals, rival -> rival.opens <= day AND day < rival.closes)).best.value
        )))
    """
    return with_boundaries.selectExpr(key, "cell", segments_expr)


def find_skewed_cells(
    changes: DataFrame, key: str, time_column: str, grid: DayGrid
) -> DataFrame:
    """Find the (key, cell) pairs with enough changes that :func:`interval_join` should split them into slices.

    Returns every such pair, identified by hash, in at most one narrow row per ``2 * CHANGES_PER_SLICE`` changes.
    """
    cell_stats = aggregate_by(
        changes,
        [
            f"xxhash64({key}, {grid.cell(to_local_date(time_column, grid.zone))}) AS _crowd"
        ],
        _slices=f"count(*) div {CHANGES_PER_SLICE}",
        _earliest=f"min(unix_micros({time_column}))",
        _latest=f"max(unix_micros({time_column}))",
    )
    return cell_stats.filter("_slices > 1")


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    at: str,
    start: str,
    end: str,
    grid: DayGrid,
    how: str = "inner",
    crowded: DataFrame | None = None,
    strategy: str = "merge",
    ids: Collection[str] = (),
) -> DataFrame:
    """Join points to intervals on ``key`` and ``start <= at < end``, using either dates or timestamps.

    The join keys are ``key`` and the grid cell, plus a time slice for the skewed cells listed in ``crowded``
    (timestamp joins only). This partitions a hot key by time and compares each point with nearby intervals rather
    than the key's full history. Both sides are shuffled for this join, so adaptive query execution (AQE) splits any
    cell that still has too many points.

    ``strategy`` is an explicit join hint because Spark's size estimates ignore exploded rows, so it would broadcast
    a side far larger than estimated. A sort-merge join can spill; pass 'broadcast' only if the size of ``intervals``
    has been measured. String columns listed in ``ids``, on either side, are packed for the join.

    ``how="left"`` keeps every point. ``how="right"`` keeps every non-empty interval, emitting a row with null point
    columns for each cell in which the interval has no match.
    """
    if isinstance(intervals.schema[start].dataType, DateType):
        point_cell_expr = grid.cell(at)
        interval_cells_expr = grid.cells(start, f"date_sub({end}, 1)")
    else:
        point_cell_expr = grid.cell(to_local_date(at, grid.zone))
        interval_cells_expr = grid.cells_of_times(start, end)
    binned_points = project(
        points, f"* EXCEPT ({key})", _point_key=key, _point_cell=point_cell_expr
    )
    binned_intervals = project(
        intervals.filter(f"{start} < {end}"), "*", _cell=interval_cells_expr
    )
    join_condition = f"_point_key = {key} AND _point_cell = _cell AND {start} <= {at} AND {at} < {end}"
    if crowded is not None:
        slices_expr = f"explode(sequence({_slice_index_expr(f'unix_micros({start})')}, {_slice_index_expr(f'unix_micros({end}) - 1')}))"
        binned_points = _add_slice_column(
            binned_points,
            crowded,
            "_point_key, _point_cell",
            _point_slice=_slice_index_expr(f"unix_micros({at})"),
        )
        binned_intervals = _add_slice_column(
            binned_intervals, crowded, f"{key}, _cell", _slice=slices_expr
        )
        join_condition += " AND _point_slice = _slice"
    ids = [*ids, "_point_key"] if key in ids else ids
    joined = unpack_ids(
        pack_ids(binned_points, ids).join(
            pack_ids(binned_intervals, ids).hint(strategy), expr(join_condition), how
        ),
        ids,
    )
    if how == "left":
        joined = with_columns(joined, **{key: "_point_key"})
    return joined.drop("_point_key", "_point_cell", "_point_slice", "_cell", "_slice")


def _slice_index_expr(micros: str) -> str:
    """Return a SQL expression for a timestamp's slice index within a skewed cell, or 0 in any other cell."""
    raw_index = f"({micros} - _earliest) div ((_latest - _earliest) div _slices + 1)"
    return f"greatest(0, least(_slices, {raw_index}))"


def _add_slice_column(
    df: DataFrame, crowded: DataFrame, key_and_cell: str, **slice_column: str
) -> DataFrame:
    joined = df.join(crowded, expr(f"xxhash64({key_and_cell}) = _crowd"), "left")
    return project(
        joined, "* EXCEPT (_crowd, _slices, _earliest, _latest)", **slice_column
    )
