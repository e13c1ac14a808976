"""Remove boilerplate lines that repeat across a site's pages, such as menus, footers and notices."""

from pyspark.sql import Column, DataFrame

from tillworks.llm.columns import TEXT_KEY, wrap_row, column, let, unwrap_row
from tillworks.operators.frames import with_columns, project, aggregate_by
from tillworks.operators.joins import lookup
from tillworks.sources.scratch import materialize, create_scratch_folder

_LINES = r"split(text, '\n')"
_LINE_HASH = let(
    "trimmed",
    r"btrim(line, ' \t\r\u000B\u000C')",
    "IF(trimmed = '', NULL, xxhash64(trimmed))",
)


def drop_boilerplate_lines(
    docs: DataFrame,
    host: str | Column = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
) -> DataFrame:
    """Remove each host's boilerplate lines from ``text``, and add ``n_lines`` and ``n_dropped_lines``.

    A line is boilerplate if it appears on more than ``max_ratio`` of the host's pages and on at least ``min_pages``,
    which protects small hosts. ``host`` is a column or column name; ``columns.extract_host`` derives one from URLs.
    Only distinct, non-empty texts count as pages, so repeated fetches of a page don't turn it into boilerplate.
    Lines are split on ``\\n``, trimmed of ASCII whitespace and compared by 64-bit hash. Blank lines are kept.

    All rows and other columns are preserved; ids are unused. Null text stays null, text with all lines removed
    becomes empty, and rows without a host are unchanged.

    Counting shuffles only hashes, keyed by host and line, so a large host is spread across all tasks. Regardless of
    page count, a host's boilerplate is no longer than ``1 / max_ratio`` average pages. Spark broadcasts these lists
    if their total size is small; otherwise the join shuffles the texts, and adaptive execution splits skewed hosts.
    """
    wrapped = wrap_row(
        docs, host=column(host) if isinstance(host, str) else host, text="text"
    )
    hashes_expr = (
        f"array_distinct(array_compact(transform({_LINES}, line -> {_LINE_HASH})))"
    )
    pages = project(
        wrapped.filter("host IS NOT NULL AND text != ''"),
        "host",
        text_key=TEXT_KEY,
        lines=hashes_expr,
    )
    with create_scratch_folder(docs.sparkSession) as folder:
        boilerplate = materialize(
            _find_boilerplate_hashes(
                materialize(pages.distinct(), folder), max_ratio, min_pages
            )
        )

    joined = with_columns(
        wrapped.drop("text").join(boilerplate, "host", "left"), text="row.text"
    )
    filter_expr = f"filter(lines, line -> NOT {_sorted_array_contains('boilerplate', _LINE_HASH)})"
    return unwrap_row(
        with_columns(with_columns(joined, lines=_LINES), kept=filter_expr),
        text=r"array_join(kept, '\n')",
        n_lines="bigint(IF(text != '', size(lines), 0))",
        n_dropped_lines="bigint(coalesce(array_size(lines) - array_size(kept), 0))",
    )


def _find_boilerplate_hashes(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the sorted hashes of each host's boilerplate lines."""
    line_hashes = project(pages, "host", line="explode(lines)")
    repeated_lines = aggregate_by(
        line_hashes, ["host", "line"], pages="count(*)"
    ).filter(f"pages >= {min_pages}")
    host_totals = aggregate_by(pages, ["host"], host_pages="count(*)")
    frequent_lines = lookup(repeated_lines, host_totals, ["host"]).filter(
        f"pages / host_pages > {max_ratio}D"
    )
    return aggregate_by(
        frequent_lines, ["host"], boilerplate="sort_array(collect_list(line))"
    )


def _sorted_array_contains(array: str, value: str) -> str:
    """Build a SQL binary search expression, avoiding quadratic time on long pages with a lot of boilerplate."""
    probe = "at + shiftleft(1, bit)"
    floor_index = f"""aggregate(
        sequence(int(log2(array_size({array}))), 0),
        0,
        (at, bit) -> IF(get({array}, {probe}) <= sought, {probe}, at))"""
    return let(
        "sought", value, f"coalesce(get({array}, {floor_index}) = sought, false)"
    )
