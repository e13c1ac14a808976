from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import lit

from tests import feeds
from tests.comparing import assert_same_rows, to_sorted_tuples
from tillworks.models.tables import STAGED_LINES
from tillworks.plans.queries import load_deliveries
from tillworks.sources import csv_files, landing, queries
from tillworks.sources.feeds import MAIN_FEEDS, PROMOS, PURCHASE_FILE_LINES
from tillworks.sources.warehouse import Warehouse

# Synthetic edge cases that CSV dialects tend to corrupt.
TEXTS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    'a"b',
    "a\\",
    '\\"',
    "\\N",
    "a\nb",
    "a\r\nb",
    "\r",
    ",",
    "#x",
    "é😀",
    "null",
]


def test_feeds_round_trip_through_csv(spark, tmp_path):
    rows_by_feed = {
        "promos": [feeds.promo(a, b, a, b, a) for a, b in product(TEXTS, TEXTS)] * 2,
        "item_logs": [],
        "purchase_logs": [
            feeds.purchase(
                "p", service_fee=fee, landed=datetime(2023, 3, 12, 2, 30, 0, 123456)
            )
            for fee in (0.1 + 0.2, 1e-300, 0.0, -0.0, None, float("inf"))
        ],
    }
    for feed in MAIN_FEEDS:
        delivery_df = feeds.to_dataframe(spark, feed, rows_by_feed[feed.name]).toDF(
            *map(str.upper, feed.columns)
        )
        csv_files.write_csv(delivery_df, str(tmp_path / f"{feed.name}.csv"))

    root = str(tmp_path / "warehouse")
    profile = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(queries.load_csv_feeds(spark, str(tmp_path), root))
    }
    for feed in MAIN_FEEDS:
        assert_same_rows(
            feed.present(Warehouse(spark, root).read(feed)),
            feeds.to_dataframe(spark, feed, rows_by_feed[feed.name]),
        )
        for column, data_type in feed.types.items():
            values = [row[column] for row in rows_by_feed[feed.name]]
            non_null = [value for value in values if value is not None]
            char_count = sum(map(len, non_null)) if data_type == "STRING" else None
            assert profile[feed.name, column] == (
                len(values),
                values.count(None),
                len(set(non_null)),
                char_count,
            )


def test_large_csv_is_split_unless_multiline(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    for name, whitespace, expected_partitions in (
        ("flat.csv", " ", range(5, 20)),
        ("folded.csv", "\n", [1]),
    ):
        (tmp_path / name).write_text(
            "n,text\n" + "".join(f'{n},"a,{whitespace}""b"""\n' for n in range(1000))
        )
        df = csv_files.read_csv(spark, str(tmp_path / name), "n INT, text STRING")
        assert df.rdd.getNumPartitions() in expected_partitions
        assert to_sorted_tuples(df) == [(n, f'a,{whitespace}"b"') for n in range(1000)]


def test_new_columns_with_arbitrary_names_propagate_to_staging(spark, tmp_path):
    new_columns = {
        "Gift `Note`, v1.2": "for Bo",
        "ITEM_COUNT": "many",
        "entries": "e",
        "load_time": "noon",
    }
    first_batch = [
        [feeds.purchase("old"), feeds.purchase("again")],
        [feeds.item_log_row("1")],
        [feeds.promo("a", "b")] * 2,
    ]
    second_batch = [
        [feeds.purchase("again", basket=[("gum", 2)])],
        [feeds.item_log_row("2")],
        [feeds.promo("c", "d")],
    ]
    for feed, first_rows, second_rows in zip(
        MAIN_FEEDS, first_batch, second_batch, strict=True
    ):
        csv_files.write_csv(
            feeds.to_dataframe(spark, feed, first_rows),
            str(tmp_path / f"1/{feed.name}.csv"),
        )
        columns = [
            *(lit(value).alias(name) for name, value in new_columns.items()),
            *reversed(feed.columns),
        ]
        csv_files.write_csv(
            feeds.to_dataframe(spark, feed, second_rows).select(columns),
            str(tmp_path / f"2/{feed.name}.csv"),
        )

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    profile_df = load_deliveries(
        spark, [str(tmp_path / "1"), str(tmp_path / "2")], warehouse.root.location
    )
    assert to_sorted_tuples(
        profile_df.filter("column_name LIKE 'gift%'"),
        "feed",
        "layer",
        "is_new",
        "row_count",
        "null_count",
    ) == [
        ("item_logs", "landing", True, 2, 1),
        ("item_logs", "standardized", True, 2, 1),
        ("promos", "landing", True, 1, 0),
        ("promos", "standardized", True, 1, 0),
        ("purchase_logs", "landing", True, 3, 2),
        ("purchase_logs", "standardized", True, 2, 1),
    ]
    lines = to_sorted_tuples(
        warehouse.read(STAGED_LINES),
        "item_count",
        "feed_item_count",
        "entries",
        "feed_load_time",
    )
    assert lines == [(1, None, None, None), (2, "many", "e", "noon")]
    for delivery_number in (1, 2):
        landing.land_delivery(
            warehouse, str(tmp_path / str(delivery_number)), delivery_number
        )
    assert [warehouse.head(feed).version for feed in MAIN_FEEDS] == [2, 2, 2]


def test_rejects_delivery_with_mismatched_header(spark, tmp_path):
    (tmp_path / "promos.csv").write_text("A,B,C,D,E\n1,2,3,4,5\n")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(Exception, match="header does not conform"):
        landing.land_feeds(warehouse, str(tmp_path), [PROMOS])
    assert warehouse.head(PROMOS) is None


def test_purchase_file_lines_are_loaded_or_quarantined_exactly_once(spark, tmp_path):
    # The malformed lines are synthetic test data.
    outcomes = {
        ' t ,p,,+12,.5,-1,1e2,"[{""a"": ""b,\\""}]"': "loaded",
        '#," ","",,,,,': "loaded",
        "": "bad_shape",
        "," * 30_000: "bad_shape",
        'a"' + "," * 30_000 + '"': "bad_shape",
        "t,p,c,1,1,1,1": "bad_shape",
        "t,p,c,1,1,1,1,b,": "bad_shape",
        't,p,c,1,1,1,1,"[{""a': "bad_shape",
        ' "t,u",p,c,1,1,1,1,b': "bad_shape",
        "t,,c,2.4 km,1,1,1,b": "bad_number",
        "t,p,c,2147483648,1,1,1,b": "bad_number",
        "t,p,c,1.0,1,1,1,b": "bad_number",
        't,p,c,1,1,1,"7,90",b': "bad_number",
        "t,p,c,1,NaN,1,1,b": "bad_number",
        "t,p,c,1,1,1e999,1,b": "bad_number",
        "t,p,c,1,1,1,7d,b": "bad_number",
        't,"",c,1,1,1,1,b': "missing_key",
    }
    lines = [
        {"file_name": "f", "line_no": n, "line_text": text}
        for n, text in enumerate(["HEADER", *outcomes], 1)
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        landing.land_purchase_files(
            warehouse, feeds.to_dataframe(spark, PURCHASE_FILE_LINES, lines)
        )

    results = to_sorted_tuples(landing.purchase_file_outcomes(warehouse))
    assert [row[2] for row in results] == list(outcomes.values())
    assert results[0][3:] == (" t ", "p", None, 12, 0.5, -1.0, 100.0, '[{"a": "b,\\"}]')
    assert results[1][3:] == ("#", " ", *[None] * 6)
    assert to_sorted_tuples(
        warehouse.read(landing.QUARANTINE), "line_text", "reason"
    ) == sorted(list(outcomes.items())[2:])


def test_load_purchase_files_matches_reference_sql(spark, shop_data):
    assert_same_rows(
        queries.load_purchase_files(spark, shop_data.path),
        shop_data.expected("load_purchase_files"),
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    files = {
        "long.csv": [f"line {n}" if n % 7 else "" for n in range(400)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    assert to_sorted_tuples(csv_files.read_numbered_lines(spark, str(tmp_path))) == [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def test_publish_replaces_previous_extract_only_on_success(spark, tmp_path):
    df = spark.createDataFrame(
        [(text, n / 3) for n, text in enumerate(TEXTS)], "name STRING, share DOUBLE"
    )
    csv_files.publish_extract(df.limit(1), str(tmp_path))
    assert_same_rows(csv_files.publish_extract(df, str(tmp_path)), df)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        csv_files.publish_extract(
            df.selectExpr("string(raise_error('no')) AS name"), str(tmp_path)
        )
    assert_same_rows(
        csv_files.read_csv(
            spark, csv_files.get_current_extract_path(spark, str(tmp_path)), df.schema
        ),
        df,
    )
    assert (
        csv_files.get_current_extract_path(spark, str(tmp_path))
        == f"file:{tmp_path}/current"
    )
