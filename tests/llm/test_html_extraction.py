"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    assert_columns_preserved,
    generate_text,
    get_sample_data_dir,
    table,
    with_conflicting_columns,
)
from tillworks.llm.corpus import read_table
from tillworks.llm.html_extraction import extract_main_text
from tillworks.llm.html_scoring import score_page
from tillworks.llm.queries import page_texts

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
ONE = generate_text(1, 60)
TWO = generate_text(2, 50)
OTHER = generate_text(3, 30)
BODY = f"<p>{ONE}</p><p>{TWO}</p>"
LINKS = "".join(f"<li><a href='/{n}'>section {n}</a>" for n in range(5))

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{OTHER}</header><nav>{LINKS}</nav><main><article><header><h1>Title</h1>
        </header>{BODY}<footer>{OTHER}</footer></article><aside>{OTHER}</aside></main><footer>{OTHER}</footer>""",
    "named": f"""<div class=cookie-notice>{OTHER}</div><div class="page has-sidebar"><div class="post post-17"><h1>Title
        </h1><div class=entry-content><p>{ONE}<div class=adSlot>{OTHER}</div><p>{TWO}</div></div>
        <div id=comments><article><p>{OTHER * 9}</p></article></div></div>""",
    "unnamed": f"""<div class=k1><ul>{LINKS}</ul></div><div class=w><div class=a><h1>Title</h1>{BODY}<ul>{LINKS}</ul>
        </div><div class=b><h3>More</h3><p>{OTHER}</p></div></div><div class=z>{OTHER}</div>""",
    "table": f"<table><tr><td><p>{OTHER}<p>Links<td><h1>Title</h1>{ONE}<br>{TWO}<tr><td>{OTHER}</table>",
    "sections": f"<article><h1>Title</h1><section><p>{ONE}</section><div><div><p>{TWO}</div></div></article><p>{OTHER}",
    "in a form": f"<form><nav>{LINKS}</nav><div><h1>Title</h1>{BODY}<form><label>Mail<input></form></div></form>",
    "in a wrapper": f"<div class=sidebar-right><main><h1>Title</h1>{BODY}</main><div class=sidebar>{OTHER}</div></div>",
    "bare": f"<title>Site</title><h1>Title</h1>{BODY}<p hidden>{OTHER}<div style='display: none'>{OTHER}</div>",
    "after an open anchor": f"<a name=top><div><h1>Title</h1><div>{BODY}</div></div><div class=z>{OTHER}</div>",
    "with a switch class": f"<div class='post comments-open'><h2>Title</h2>{BODY}</div><p id=comments>{OTHER * 9}",
    "main by role": f"<div class=sidebar-left><div role=main><h2>Title</h2>{BODY}</div><aside>{OTHER}</aside></div>",
    "in a wrapper above long comments": f"""<div class=content-sidebar><article><h1>Title</h1>{BODY}</article>
        <aside>{OTHER}</aside></div><div id=comments>{OTHER * 9}</div>""",
    "beside headlined teasers": f"<div><h1>Title</h1>{BODY}<aside><article><h1>More</h1>{OTHER}</article></aside>",
    "above unnamed comments": f"""<div class=a><h1>Title</h1>{BODY}</div>
        <div class=b><h3>Comments (1)</h3><article>{OTHER * 5}</article></div>""",
    "around unnamed comments": f"<article><h1>Title</h1>{BODY}<section><h2>3 comments</h2>{OTHER}</section></article>",
    "misnested": f"<font><article><h1>Title</h1><p>{ONE}</p></font><p>{TWO}</p></article>",
    "with ornaments and controls": f"""<article><h1>Title<a href=#top aria-hidden=true>#</a></h1>{BODY}
        <label>Mail <input></label><datalist><option>x</datalist><noframes>{OTHER}</noframes></article>""",
}


def extract_best_text(page: str) -> str:
    blocks, containers = score_page(page)
    return "\n".join(
        block for start, end in containers[0].ranges for block in blocks[start:end]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_common_layouts(layout):
    assert extract_best_text(LAYOUTS[layout]) == f"Title\n{ONE}\n{TWO}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a \n\t <b>bo</b>ld &amp;amp; &#x41;&eacute; 1 < 2<p>next &copy",
            "a bold &amp; Aé 1 < 2\nnext ©",
        ),
        ("<p>a<script>x = '</p>'</script><!-- <p>b --><style>p {}</style>c</P>", "ac"),
        (
            "<p>same<p>same</div></span><p><a href=x>one link</a>",
            "same\nsame\none link",
        ),
        (
            "<pre><code>x = 1 <span class=comment># why</span></code></pre>",
            "x = 1 # why",
        ),
        (
            "<h2><span id=Social_life>Social life</span></h2><div><a href=x>Buy now</a></div>text",
            "Social life\ntext",
        ),
        ("<![unknown]><p>text<a href='cut off", "text"),
        (f"<nav>{LINKS}</nav><footer>{OTHER}</footer>", ""),
        ("&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
        ("<div>" * 20_000 + "deep", "deep"),
        (
            f"<div><a href=x>left open <a href=y>closed</a> {ONE}</div>",
            f"left open closed {ONE}",
        ),
        (
            "<main><section id=side-effects><h2>Side effects</h2>none</section></main>",
            "Side effects\nnone",
        ),
        (
            "<main>text<section id=related-posts><h2>Related posts</h2>more</section></main>",
            "text",
        ),
        (
            "<main><div><h2>Comments on the draft</h2>few</div><p class=comments-closed>No",
            "Comments on the draft\nfew",
        ),
        (
            "<b><p>first</b> second<p>third<button><div>press</button> on",
            "first second\nthird\non",
        ),
        (
            "<p>see <a class=search-link href=x>this</a> <span class=ad>Buy</span> and go on",
            "see this and go on",
        ),
        ("<p>text<p> <span class=copyright>All rights reserved</span>", "text"),
    ],
    ids=range(16),
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_best_text(page) == text


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *re.split("(<[^>]*>)", "".join(LAYOUTS.values())),
                "<",
                "<!--",
                "&#",
                "<![",
                "</",
            ]
        )
    )
)
def test_malformed_html_produces_ordered_block_ranges(fragments):
    blocks, containers = score_page("".join(fragments))
    for container in containers:
        bounds = [
            0,
            *(bound for block_range in container.ranges for bound in block_range),
            len(blocks),
        ]
        assert bounds == sorted(bounds)


def test_host_consensus_selects_article_over_longer_comments(spark):
    def build_post(n, n_comments):
        comments_html = f"<p>{OTHER}</p>" * n_comments
        return f"<div class='q item-{n}'><p>{ONE}</p><p>page {n}</p></div><div class=r>{comments_html}</div>"

    rows = [
        (n, f"https://blog.example.com/{n}", build_post(n, 20 if n == 0 else 0))
        for n in range(6)
    ]
    rows += [
        (n, f"http://BLOG.example.com/{n}", f"<div class=s><p>{TWO}<p>page {n}</div>")
        for n in range(6, 9)
    ]
    rows += [(9, "https://other.example.com/", build_post(9, 20))]
    results = sorted(extract_main_text(table(spark, rows, PAGE_SCHEMA)).collect())
    assert [row.text for row in results[:9]] == [
        f"{ONE if n < 6 else TWO}\npage {n}" for n in range(9)
    ]
    assert [row.content_path for row in results] == ["body>div.item.q"] * 6 + [
        "body>div.s"
    ] * 3 + ["body>div.r"]
    assert [row.by_consensus for row in results] == [True] * 9 + [False]


def test_rare_template_keeps_article_when_consensus_path_is_a_teaser(spark):
    rows = [
        (n, "https://example.com/", f"<div class=box>{BODY}</div>") for n in range(5)
    ]
    rows.append(
        (
            5,
            "https://example.com/",
            f"<div class=box>{OTHER}</div><article><h1>Title</h1>{BODY}</article>",
        )
    )
    results = sorted(extract_main_text(table(spark, rows, PAGE_SCHEMA)).collect())
    assert [row.text for row in results] == [f"{ONE}\n{TWO}"] * 5 + [
        f"Title\n{ONE}\n{TWO}"
    ]


def test_handles_edge_case_rows_long_pages_and_empty_input(spark):
    rows = [
        (1, None, "<p>x"),
        (1, None, "<p>x"),
        (2, "", None),
        (None, "://", ""),
        (3, "a", "<p>y" * 100_000),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(table(spark, rows, PAGE_SCHEMA))
    )
    assert sorted(row.text for row in result_df.collect()) == [
        "",
        "",
        "x",
        "x",
        "\n".join("y" * 100_000),
    ]
    assert_columns_preserved(result_df)
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).isEmpty()


def test_extracts_exact_article_text_from_sample_pages(spark):
    results_by_id = {
        row.page_id: row for row in page_texts(spark, get_sample_data_dir()).collect()
    }
    for page in read_table(spark, get_sample_data_dir(), "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        expected_text = "\n".join(filter(None, blocks))
        assert results_by_id[page.page_id][1:4] == (
            page.url,
            expected_text,
            len(expected_text),
        )
