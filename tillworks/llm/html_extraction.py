"""Extract the main text of web pages using per-host consensus.

Scoring a single page is unreliable: its comments may be longer than its article. Sites build their pages from a few
templates, so each page votes for the tag-class path of its best container, and the winning paths drive extraction.
"""

import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.llm.columns import wrap_row, extract_host, unwrap_row
from tillworks.llm.html_scoring import score_page
from tillworks.llm.tasks import apply_text_udf
from tillworks.operators.frames import with_columns, aggregate_by
from tillworks.operators.joins import lookup
from tillworks.sources.scratch import materialize

_PAGE_SCHEMA = """STRUCT<
    blocks: ARRAY<STRING>,
    containers: ARRAY<STRUCT<
        path: STRING, score: DOUBLE, has_headline: BOOLEAN, ranges: ARRAY<STRUCT<start: INT, end: INT>>>>>"""


def extract_main_text(
    pages: DataFrame, min_votes: int = 3, min_share: float = 0.05
) -> DataFrame:
    """Replace ``html`` with ``text``, which holds the article's blocks in page order, one per line.

    Character references are decoded, and whitespace within a block is collapsed to one space. Also adds
    ``content_path``, the extracted container's path, and ``by_consensus``, whether it won the vote for the ``url`` host.

    A path wins if it ranks first on most of the host's pages that contain it, and on at least ``min_votes`` pages and
    ``min_share`` of all the host's pages. Each page uses the most-voted winning path it contains (ties are broken by
    ascending path). Pages with no winning path or no host fall back to their own best container. A container with a
    headline is never replaced by one without, since the same path may serve another purpose in that page's template.
    Null or empty HTML yields empty text. All rows and other columns are preserved. Each row has one vote; ids are unused.

    Pages are parsed once. Votes are pre-aggregated before the shuffle, and a host has at most ``1 / min_share``
    winning paths, so large hosts do not cause skew.
    """
    if not 0 < min_share <= 1:
        raise ValueError("the share must be above 0 and at most 1")
    scored = wrap_row(
        pages,
        host=extract_host("url"),
        page=apply_text_udf(pages.sparkSession, _score_pages, _PAGE_SCHEMA, "html"),
    )
    without_html = scored.select(
        scored.row.dropFields("html").alias("row"), "host", "page.*"
    )
    parsed = materialize(without_html, compression="zstd")
    top_paths = materialize(_select_top_paths(parsed, min_votes, min_share))

    eligible_expr = "filter(containers, found -> found.has_headline OR NOT containers[0].has_headline).path"
    joined = with_columns(
        parsed.join(top_paths, "host", "left"),
        agreed=f"get(array_intersect(winners, {eligible_expr}), 0)",
    )
    selected = with_columns(
        joined,
        chosen="get(containers, coalesce(int(array_position(containers.path, agreed)) - 1, 0))",
    )
    lines_expr = "flatten(transform(chosen.ranges, part -> slice(blocks, part.start + 1, part.end - part.start)))"
    return unwrap_row(
        selected,
        text=rf"coalesce(array_join({lines_expr}, '\n'), '')",
        content_path="chosen.path",
        by_consensus="agreed IS NOT NULL",
    )


def _score_pages(pages: pa.Array) -> list[tuple]:
    return [score_page(html) for html in pages.to_pylist()]


def _select_top_paths(parsed: DataFrame, min_votes: int, min_share: float) -> DataFrame:
    """Return each host's winning paths as ``winners``, sorted by descending vote count."""
    voting_pages = parsed.filter("host IS NOT NULL AND get(containers.score, 0) > 0")
    page_paths = voting_pages.selectExpr(
        "host", "posexplode(containers.path) AS (preference, path)"
    )
    vote_counts = aggregate_by(
        page_paths, ["host", "path"], votes="count_if(preference = 0)", pages="count(*)"
    )
    majority_paths = vote_counts.filter(f"votes >= {min_votes} AND 2 * votes > pages")
    with_totals = lookup(
        majority_paths,
        aggregate_by(voting_pages, ["host"], host_pages="count(*)"),
        ["host"],
    )
    ranked_paths_expr = "sort_array(collect_list(struct(-votes AS place, path))).path"
    return aggregate_by(
        with_totals.filter(f"votes >= {min_share}D * host_pages"),
        ["host"],
        winners=ranked_paths_expr,
    )
