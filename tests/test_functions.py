import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.comparing import to_sorted_tuples
from tillworks.functions import documents, labels, numbers, times
from tillworks.settings import DEFAULTS, Settings


@pytest.fixture
def values(spark):
    def evaluate(expressions):
        [row] = to_sorted_tuples(
            spark.sql(
                "SELECT "
                + ", ".join(f"{sql} AS v{n}" for n, sql in enumerate(expressions))
            )
        )
        return list(row)

    return evaluate


def test_money_rounds_half_away_from_zero(values):
    amounts = [
        "2.675D",
        "-1.005D",
        "0.1449D",
        "'7.905'",
        "double('nan')",
        "double('inf')",
        "'ten'",
        "1e300",
    ]
    assert values(map(numbers.money, amounts)) == [
        2.68,
        -1.01,
        0.14,
        7.91,
        None,
        None,
        None,
        None,
    ]


def test_integer_conversion_rounds_instead_of_truncating(values):
    inputs = [
        "'19.6'",
        "'-7.5'",
        "'2.4999999999999999999'",
        "'2147483647.5'",
        "'ten'",
        "''",
        "NULL",
    ]
    assert values(map(numbers.whole, inputs)) == [20, -8, 2, None, None, None, None]


def test_quotient_matches_rounded_exact_fraction(spark):
    rng = random.Random(1)
    pairs = [
        (
            rng.randint(-(10**6), 10**6),
            rng.choice([8, 200, -400, rng.randint(1, 10**4)]),
        )
        for _ in range(500)
    ]
    # The first quotient is just below half a cent; low-precision division would round it up through double rounding.
    pairs += [(10**11, 2 * 10**13 + 1), (1, 200), (-1, 200)]
    df = spark.createDataFrame(
        [(Decimal(a) / 100, Decimal(b) / 100) for a, b in pairs],
        "a DEC(28, 2), b DEC(28, 2)",
    )
    for a, b, actual in df.selectExpr("a", "b", numbers.quotient("a", "b")).collect():
        exact = Fraction(a) / Fraction(b) * 100
        assert actual * 100 == int(exact + Fraction(1, 2) * (1 if exact > 0 else -1))


def test_division_by_zero_returns_null(values):
    assert (
        values(
            f("5", "0")
            for f in (numbers.quotient, numbers.percent, numbers.growth, numbers.ratio)
        )
        == [None] * 4
    )


def test_parse_timestamp_accepts_only_feed_format(values):
    valid = ["2023-04-09 18:07:31.254 Z", "2023-04-09 18:07:31 Z"]
    invalid = [
        "2023-02-30 00:00:00 Z",
        "2023-04-09 18:07:31",
        "2023-04-09",
        " 2023-04-09 18:07:31 Z",
        "now",
        "",
    ]
    assert values(times.parse_timestamp(f"'{text}'") for text in valid + invalid) == [
        datetime(2023, 4, 9, 18, 7, 31, 254000),
        datetime(2023, 4, 9, 18, 7, 31),
        *[None] * len(invalid),
    ]


def test_date_conversions_use_business_time_zone(values):
    late_evening = times.parse_timestamp("'2023-06-30 22:30:00 Z'")
    before_epoch = times.parse_timestamp("'1969-12-31 23:59:59.5 Z'")
    assert values(
        [
            times.to_local_date(late_evening, "UTC"),
            times.to_local_date(late_evening, "Europe/Berlin"),
            times.to_local_date(before_epoch, "UTC"),
            times.start_of_day("DATE'2023-07-01'", "Europe/Berlin"),
        ]
    ) == [
        date(2023, 6, 30),
        date(2023, 7, 1),
        date(1969, 12, 31),
        datetime(2023, 6, 30, 22),
    ]


def test_months_apart_counts_month_boundaries(values):
    date_ranges = [
        ("2023-01-31", "2023-02-01"),
        ("2023-02-01", "2023-02-28"),
        ("2022-12-15", "2024-01-01"),
    ]
    assert values(
        times.months_apart(f"DATE'{a}'", f"DATE'{b}'") for a, b in date_ranges
    ) == [1, 0, 13]


def test_malformed_json_is_not_partially_parsed(spark):
    # The malformed documents are synthetic test data.
    texts = [
        '{"a": "x", "b": [1]}',
        '{"a": "x", "b": [1',
        '{"a": "x"}}',
        '{"a": "x"} y',
        "{'a': 'x'}",
        '["x"]',
        "",
    ]
    texts += [
        '{"a": "x", "b": [1,, 2], "c": {}}',
        '{"a": "x"},"y":1',
        '{"a": "x"}]',
        '{"a": "x"},{}',
        None,
    ]
    well_formed = ['{"a": "x", "b": [1, {}], "c": 2}', '{"a": "earlier", "a": "x"}']
    parsed_df = spark.createDataFrame(
        [(text,) for text in well_formed + texts], "text STRING"
    ).selectExpr("text", documents.parse_json_envelope("text") + " AS envelope")
    value_expr = documents.unwrap_json_envelope(
        "envelope", "text", "STRUCT<a: STRING, b: ARRAY<INT>>"
    )
    assert [row[0] for row in parsed_df.selectExpr(value_expr).collect()] == [
        ("x", [1, None]),
        ("x", None),
        ("x", [1]),
        *[None] * 11,
    ]


@pytest.mark.parametrize(
    ("classify", "scheme", "inputs", "places"),
    [
        (
            labels.distance_class,
            labels.DISTANCE_CLASSES,
            "-1 1999 2000 4999 5000 9999 10000 NULL",
            "0 0 1 1 2 2 3 3",
        ),
        (
            labels.basket_size,
            labels.BASKET_SIZES,
            "1 2 3 5 6 10 11 NULL",
            "0 1 2 2 3 3 4 4",
        ),
        (labels.category_diversity, labels.CATEGORY_DIVERSITIES, "0 1 2 3", "2 0 1 2"),
        (labels.season, labels.SEASONS, "12 1 2 3 5 6 8 9 11", "0 0 0 1 1 2 2 3 3"),
        (
            labels.recency_band,
            labels.RECENCY_BANDS,
            "-1 7 8 30 31 90 91",
            "0 0 1 1 2 2 3",
        ),
        (
            labels.promo_usage_band,
            labels.PROMO_USAGE_BANDS,
            "0 0.01 24.99 25 50 74.99 75 NULL",
            "0 1 1 2 3 3 4 4",
        ),
        (
            lambda purchases: labels.frequency_segment(
                purchases, DEFAULTS.frequency_limits
            ),
            labels.FREQUENCY_SEGMENTS,
            "0 1 2 25 26 40 41 63 64",
            "0 1 2 2 3 3 4 4 5",
        ),
        (
            lambda revenue: labels.value_segment(revenue, DEFAULTS.value_limits),
            labels.VALUE_SEGMENTS,
            "-0.01 0 0.01 190 190.01 310 490 490.01",
            "4 0 1 1 2 2 3 4",
        ),
        (
            lambda growth: labels.growth_trend(growth, "10.10"),
            labels.GROWTH_TRENDS,
            "25.11 25.10 10.11 10.10 -4.89 -4.90 NULL",
            "0 1 1 2 2 3 3",
        ),
    ],
)
def test_label_boundaries(values, classify, scheme, inputs, places):
    assert values(map(classify, inputs.split())) == [
        scheme[int(index)] for index in places.split()
    ]


def test_performance_classes(values):
    cases = {
        "11 10 0.9D 1": labels.STAR,
        "10 10 0.9D 1": labels.ANCHOR,
        "NULL 10 1D 50": labels.UNDERPERFORMER,
        "20 10 0.49D 10": labels.RISING,
        "19.99 10 0.49D 10": labels.UNDERPERFORMER,
        "20 10 0.5D 10": labels.UNDERPERFORMER,
        "20 10 0.49D 9": labels.UNDERPERFORMER,
        "0.01 -30 0D 10": labels.RISING,
        "0 -30 0D 10": labels.UNDERPERFORMER,
    }
    assert values(labels.performance_class(*case.split()) for case in cases) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "wrong", [{"calendar_end": date(2020, 1, 1)}, {"frequency_limits": (40, 25, 63)}]
)
def test_settings_reject_inconsistent_values(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
