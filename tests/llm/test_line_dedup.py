from tests.comparing import assert_same_rows, connect
from tests.llm.samples import (
    assert_columns_preserved,
    create_documents_df,
    sort_rows,
    get_sample_data_dir,
    table,
    with_edge_case_rows,
)
from tillworks.llm.columns import extract_host
from tillworks.llm.line_dedup import drop_boilerplate_lines
from tillworks.llm.queries import (
    TEXTS_WITHOUT_BOILERPLATE_SQL,
    texts_without_boilerplate,
)


def run_line_dedup(spark, pages: list[tuple], **options) -> list[tuple]:
    docs = create_documents_df(
        spark, [(n, text, None, host) for n, (host, text) in enumerate(pages)]
    )
    rows = sorted(drop_boilerplate_lines(docs, **options).collect())
    return [(row.text, row.n_lines, row.n_dropped_lines) for row in rows]


def test_line_frequency_threshold_applies_per_host(spark):
    small_host = [
        ("small", f"Menu\npage {n}" if n < 3 else f"page {n}") for n in range(9)
    ]
    at_threshold = [
        ("large", f"Menu\nMenu\npage {n}" if n < 3 else f"page {n}") for n in range(10)
    ]
    tiny_host = [("tiny", f"Menu\npage {n}") for n in range(2)]
    texts = [
        text
        for text, *_ in run_line_dedup(
            spark, small_host + at_threshold + tiny_host, max_ratio=0.3
        )
    ]
    assert texts == [f"page {n}" for n in range(9)] + [
        text for _, text in at_threshold + tiny_host
    ]


def test_handles_whitespace_blank_lines_duplicates_and_nulls(spark):
    cases = [
        ("a", " Menu\r\n\none\n \nMenu", ("\none\n ", 5, 2)),
        ("a", "two\n\n\tMenu\x0b\n", ("two\n\n", 4, 1)),
        ("a", "Menu", ("", 1, 1)),
        ("a", "menu\n\n", ("menu\n\n", 3, 0)),
        ("a", None, (None, 0, 0)),
        ("a", "", ("", 0, 0)),
        *[("a", "fetched often\nMenu", ("fetched often", 2, 1))] * 20,
        *[(None, f"Menu\n{n}", (f"Menu\n{n}", 2, 0)) for n in range(5)],
    ]
    assert run_line_dedup(spark, [case[:2] for case in cases]) == [
        case[2] for case in cases
    ]


def test_cleans_long_pages_without_truncation(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(100_000))
    pages = [("a", f"{boilerplate}\nown {n}") for n in range(3)]
    assert run_line_dedup(spark, pages) == [
        (f"own {n}", 100_001, 100_000) for n in range(3)
    ]


def test_edge_case_rows_and_empty_input_pass_through(spark):
    rows = [(*row, None, "one host") for row in with_edge_case_rows(["text"])]
    result_df = drop_boilerplate_lines(create_documents_df(spark, rows))
    assert sort_rows(row[:4] for row in result_df.collect()) == sort_rows(rows)
    assert_columns_preserved(result_df)
    assert drop_boilerplate_lines(create_documents_df(spark, [])).isEmpty()


def test_extracts_host_from_url(spark):
    hosts = {
        "https://Shop.Example.com:8080/a?b=c@d": "shop.example.com",
        "http://someone@example.org#top": "example.org",
        "example.net/page": "example.net",
        "http://[::1]:80/": "[::1]",
        "/relative": None,
        None: None,
    }
    assert (
        dict(
            table(spark, [(url,) for url in hosts], "url STRING")
            .select("url", extract_host("url"))
            .collect()
        )
        == hosts
    )


def test_matches_reference_sql_on_sample_documents(spark):
    expected = connect(get_sample_data_dir()).sql(TEXTS_WITHOUT_BOILERPLATE_SQL)
    assert_same_rows(texts_without_boilerplate(spark, get_sample_data_dir()), expected)
