from datetime import date

import pytest

from tests import feeds
from tests.feeds import item_log_row, promo, purchase
from tillworks.cli import main
from tillworks.sources import csv_files
from tillworks.sources.feeds import MAIN_FEEDS


def test_cli_end_to_end_from_source_files_to_reports(spark, tmp_path, capsys):
    rows_by_feed = {
        "item_logs": [item_log_row("1", price=2)],
        "promos": [promo("2023-05-07", "2023-05-01")],
        "purchase_logs": [
            purchase("p", basket=[("tea", 21)], total_basket_value=500.0)
        ],
    }
    for feed in MAIN_FEEDS:
        csv_files.write_csv(
            feeds.to_dataframe(spark, feed, rows_by_feed[feed.name]),
            str(tmp_path / f"{feed.name}.csv"),
        )

    def run_cli(*args: str) -> tuple[int, str]:
        exit_code = main([*args, "--warehouse", str(tmp_path / "warehouse")], spark)
        return exit_code, capsys.readouterr().out

    assert run_cli("land", str(tmp_path))[0] == 0
    assert (
        "mart_customer_monthly_summary"
        in run_cli("load", "--run", "1", "--as-of", "2023-06-09")[1]
    )
    assert (
        "42.0"
        in run_cli("report", "revenue_by_month", "--csv", str(tmp_path / "extract"))[1]
    )
    assert (
        "30"
        in run_cli(
            "sql", "SELECT days_since_last_purchase FROM marts.mart_customer_summary"
        )[1]
    )
    assert "|p " in run_cli("lookup", "fact_purchases", "--customer", "ada")[1]

    assert "ada" not in run_cli("report", "at_risk_customers")[1]
    assert "|30 " in run_cli("report", "at_risk_customers", "--set", "idle_days=29")[1]
    assert "|31 " in run_cli("report", "at_risk_customers", "--as-of", "2023-06-10")[1]
    assert (
        str(date.today())
        in run_cli("report", "customer_status_as_of", "--as-of", "today")[1]
    )
    with pytest.raises(SystemExit, match="takes no as_of_date"):
        run_cli("report", "area_served", "--as-of", "today")

    assert run_cli("check", "--select", "facts")[0] == 0
    exit_code, output = run_cli("check", "--select", "dim_promotions")
    assert exit_code == 1 and "promo_end_date" in output

    def list_tables_with_superseded_dirs() -> list[str]:
        return [path.split("/")[-3] for path in run_cli("superseded")[1].splitlines()]

    assert list_tables_with_superseded_dirs() == ["check_results"]
    run_cli("build", "--select", "dim_dates")
    assert list_tables_with_superseded_dirs() == ["dim_dates", "check_results"]
