import pytest

from tests import feeds
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.feeds import item_log_row, promo, purchase
from tillworks.crosscheck import list_reference_queries
from tillworks.plans.lineage import MODELS, select
from tillworks.quality import queries

QUERIES_WITH_REFERENCE_SQL = [
    name for name in list_reference_queries() if hasattr(queries, name)
]


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_audit_matches_reference_sql(spark, built, any_data, name):
    assert_same_rows(
        getattr(queries, name)(spark, built(any_data)), any_data.expected(name)
    )


def expected_results(dataset, suite) -> list[tuple]:
    """Compute expected results by running each check as a separate query on the reference SQL tables."""
    results = []
    for table, checks in suite.items():
        reference = (
            dataset.expected(table.name)
            if table in MODELS
            else dataset.database.table(table.name)
        )
        rows = dataset.database.from_arrow(reference.to_arrow_table())
        for check in checks:
            if check.holds:
                violations = rows.filter(f"({check.holds}) IS FALSE")
            else:
                violations = rows.aggregate(
                    f"{check.column}, count(*) AS copies"
                ).filter("copies > 1")
            status = check.severity if len(violations) else "pass"
            results.append(
                (
                    table.name,
                    check.column,
                    check.rule,
                    check.severity,
                    len(violations),
                    status,
                )
            )
    return sorted(results)


def test_promotion_outcomes_match_hand_computed_values(spark, tmp_path):
    promos = [
        *[promo("2023-05-10", "2023-05-11", "30")] * 2,
        promo("2023-05-09", "2023-05-11", "20"),
        promo("2023-05-01", "2023-05-10", "40"),
        promo("2023-05-10", "2023-05-10", "50"),
        promo("soon", "2023-05-11", "60"),
        promo("2023-05-10", "2023-05-11", "70", item="mate"),
    ]
    data_dir = feeds.write(
        tmp_path,
        item_logs=[item_log_row("1")],
        promos=promos,
        purchase_logs=map(purchase, "pq"),
    )
    columns = (
        "discount_percentage",
        "copies",
        "lines_covered",
        "lines_priced",
        "outcome",
    )
    assert to_sorted_tuples(queries.promotion_outcomes(spark, data_dir), *columns) == [
        (20, 1, 2, 0, "outbid"),
        (30, 2, 2, 2, "applied"),
        (40, 1, 0, 0, "no_sales"),
        (50, 1, 0, 0, "empty_window"),
        (60, 1, 0, 0, "unreadable_window"),
        (70, 1, 0, 0, "unknown_item"),
    ]
