"""Build, load, test and query a shop's warehouse."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.mining import queries as mining_queries
from tillworks.plans import corrections
from tillworks.plans.build import TableStep, build_tables, get_control_totals
from tillworks.plans.incremental import LoadRun, load
from tillworks.plans.lineage import Shop, select
from tillworks.plans.tracing import PURCHASE_TABLES
from tillworks.quality import queries as quality_queries
from tillworks.quality import suites
from tillworks.reports import queries as report_queries
from tillworks.session import build_session
from tillworks.settings import Settings
from tillworks.sources import catalog, csv_files, landing
from tillworks.sources.feeds import ITEM_LOGS
from tillworks.streaming import items, monitors, purchases

REPORTS = {
    name: function
    for module in (report_queries, mining_queries, quality_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith(("_", "run_"))
}

STREAMS = {
    "line_facts": purchases.line_facts,
    "customer_totals": purchases.customer_totals,
    "customer_months": purchases.customer_months,
    "product_performance": purchases.product_performance,
    "item_history": items.item_history,
    "hourly_orders": monitors.hourly_orders,
    "feed_quality": monitors.feed_quality,
}

# Report parameters that --as-of can set.
_AS_OF_PARAMETERS = ("as_of_date", "as_of_dates", "cut_off")


def _day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


# Parsers for report arguments, keyed by the parameter's type annotation.
_ARGUMENT_PARSERS = {
    int: int,
    float: float,
    str | None: str,
    date: _day,
    date | None: _day,
    Sequence[date] | None: lambda text: [_day(day) for day in text.split(",")],
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code, which is 1 if data quality checks report errors."""
    options = _build_parser().parse_args(argv)
    overrides = {
        field.name: getattr(options, field.name, None) for field in fields(Settings)
    }
    settings = Settings(
        **{name: value for name, value in overrides.items() if value is not None}
    )
    shop = Shop.writing(
        spark or build_session(), options.feeds, options.warehouse, settings
    )
    try:
        options.command(shop, options)
    except suites.ChecksFailed as exc:
        print(f"not publishable: {exc}", file=sys.stderr)
        return 1
    return 0


def _land(shop: Shop, options: argparse.Namespace) -> None:
    """Overwrite the three landing tables from CSV files, or append a numbered delivery to them."""
    if options.delivery is None:
        landing.land_feeds(shop.warehouse, options.folder)
    else:
        landing.land_delivery(shop.warehouse, options.folder, options.delivery)
    _show(landing.profile_landing_tables(shop.warehouse), options)


def _land_purchase_files(shop: Shop, options: argparse.Namespace) -> None:
    """Ingest purchase CSV files line by line and quarantine invalid lines."""
    landing.land_purchase_files(
        shop.warehouse, csv_files.read_numbered_lines(shop.spark, options.folder)
    )
    _show(
        landing.purchase_file_outcomes(shop.warehouse).groupBy("status").count(),
        options,
    )


def _build(shop: Shop, options: argparse.Namespace) -> None:
    """Build tables from scratch (full refresh)."""
    tables = select(*options.select)
    build_tables(shop, tables, options.run, _make_publisher(shop, options, scan=True))
    _show(get_control_totals(shop.warehouse, tables), options)


def _load(shop: Shop, options: argparse.Namespace) -> None:
    """Incrementally load tables and their upstream dependencies."""
    tables = select(*options.select)
    run = LoadRun(options.run, shop.settings.as_of_date, options.landed_before)
    full_refresh = () if options.full_refresh is None else select(*options.full_refresh)
    load(shop, run, tables, full_refresh, _make_publisher(shop, options, scan=False))
    for table in tables:
        print(
            f"{table.layer}.{table.name}: version {shop.warehouse.head(table).version}"
        )


def _restate(shop: Shop, options: argparse.Namespace) -> None:
    """Reprice the line item fact table using late-arriving item versions."""
    late_items_df = shop[ITEM_LOGS].filter(
        f"landed_at >= TIMESTAMP_NTZ'{options.landed_since}'"
    )
    _show(corrections.restate_line_fact(shop, late_items_df), options)


def _check(shop: Shop, options: argparse.Namespace) -> None:
    """Run the data quality checks, store their results and fail on errors."""
    results = suites.run_checks(
        shop, select(*options.select) if options.select else None
    )
    _show(shop.warehouse.read(suites.CHECK_RESULTS).filter("status != 'pass'"), options)
    suites.require_passed(results)


def _report(shop: Shop, options: argparse.Namespace) -> None:
    """Run a report, audit or model on the warehouse, or on the raw feeds if they are given."""
    report = REPORTS[options.name]
    parameters = dict(list(inspect.signature(report).parameters.items())[2:])
    raw_args = {
        name: value
        for name, _, value in (setting.partition("=") for setting in options.set)
    }
    if options.as_of_date:
        raw_args[next(filter(parameters.get, _AS_OF_PARAMETERS), "as_of_date")] = (
            options.as_of_date.isoformat()
        )
    if unknown := [name for name in raw_args if name not in parameters]:
        sys.exit(
            f"{options.name} takes no {', '.join(unknown)}; it takes {', '.join(parameters) or 'no parameters'}"
        )
    kwargs = {
        name: _ARGUMENT_PARSERS[parameters[name].annotation](text)
        for name, text in raw_args.items()
    }
    _show(report(shop.spark, options.feeds or options.warehouse, **kwargs), options)


def _lookup(shop: Shop, options: argparse.Namespace) -> None:
    """Show the stored rows for one customer or purchase."""
    key = (
        ("purchase_key", options.purchase)
        if options.customer is None
        else ("customer_key", options.customer)
    )
    table = next(table for table in PURCHASE_TABLES if table.name == options.table)
    _show(table.present(shop.warehouse.lookup(table, *key)), options)


def _sql(shop: Shop, options: argparse.Namespace) -> None:
    """Run a Spark SQL query over the built tables, such as marts.mart_sales_summary."""
    for table in filter(shop.warehouse.head, select()):
        catalog.publish(shop.warehouse, table, options.catalog_prefix, scan=False)
    _show(shop.spark.sql(options.query), options)


def _stream(shop: Shop, options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as Parquet files arrive in a folder."""
    job = STREAMS[options.name](shop)
    job.start(
        options.inbox, options.every, options.batch_bytes, options.state_partitions
    ).awaitTermination()


def _superseded(shop: Shop, options: argparse.Namespace) -> None:
    """List the data folders that the tables no longer use."""
    for path in shop.warehouse.superseded():
        print(path)


def _make_publisher(shop: Shop, options: argparse.Namespace, scan: bool) -> TableStep:
    return partial(
        catalog.publish, shop.warehouse, prefix=options.catalog_prefix, scan=scan
    )


def _show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.csv:
        df = csv_files.publish_extract(df, options.csv)
    df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common_args, as_of_args, selection_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    common_args.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    common_args.add_argument(
        "--feeds",
        help="folder of raw Parquet feeds to read instead of the landing tables",
    )
    common_args.add_argument(
        "--catalog-prefix",
        default="",
        help="put before the layer names in Spark's catalog",
    )
    common_args.add_argument(
        "--csv", help="also publish the whole result as a CSV extract in this folder"
    )
    common_args.add_argument(
        "--rows", type=int, default=50, help="rows of the result to print"
    )
    as_of_args.add_argument(
        "--as-of",
        dest="as_of_date",
        type=_day,
        help="day up to which ages count, or 'today'",
    )
    settings_args = argparse.ArgumentParser(add_help=False, parents=[as_of_args])
    settings_args.add_argument(
        "--time-zone", help="zone in which the shop's days begin"
    )
    settings_args.add_argument("--calendar-start", type=date.fromisoformat)
    settings_args.add_argument("--calendar-end", type=date.fromisoformat)
    settings_args.add_argument(
        "--frequency-limits", type=int, nargs=3, metavar="PURCHASES"
    )
    settings_args.add_argument("--value-limits", type=float, nargs=3, metavar="REVENUE")
    selection_args.add_argument(
        "--select",
        nargs="+",
        default=[],
        help="tables or layers; name+ adds dependents",
    )

    parser = argparse.ArgumentParser(prog="tillworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[common_args, *parents],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(command=handler)
        return subparser

    land_parser = add_command("land", _land)
    land_parser.add_argument("folder")
    land_parser.add_argument(
        "--delivery",
        type=int,
        help="a higher number for each delivery that is to be added",
    )
    add_command("land-purchase-files", _land_purchase_files).add_argument("folder")
    build_parser = add_command("build", _build, settings_args, selection_args)
    build_parser.add_argument(
        "--run", help="a name under which a stopped build resumes"
    )
    load_parser = add_command("load", _load, settings_args, selection_args)
    load_parser.add_argument(
        "--run",
        type=int,
        required=True,
        help="a higher number for each run; repeat it to resume",
    )
    load_parser.add_argument(
        "--full-refresh",
        nargs="*",
        help="tables or layers to rebuild whole; all if none is named",
    )
    load_parser.add_argument(
        "--landed-before",
        type=datetime.fromisoformat,
        help="ignore rows from this UTC time on",
    )
    restate_parser = add_command("restate", _restate, settings_args)
    restate_parser.add_argument(
        "--landed-since",
        type=datetime.fromisoformat,
        required=True,
        help="the last restatement",
    )
    add_command("check", _check, settings_args, selection_args)
    report_parser = add_command("report", _report, as_of_args)
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    report_parser.add_argument(
        "--set",
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="such as idle_days=60",
    )
    lookup_parser = add_command("lookup", _lookup)
    lookup_parser.add_argument(
        "table", choices=[table.name for table in PURCHASE_TABLES]
    )
    key_group = lookup_parser.add_mutually_exclusive_group(required=True)
    key_group.add_argument("--customer")
    key_group.add_argument("--purchase")
    add_command("sql", _sql).add_argument("query")
    stream_parser = add_command("stream", _stream, settings_args)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("inbox")
    stream_parser.add_argument(
        "--every", help="such as '1 hour'; without it, stop once the inbox is drained"
    )
    stream_parser.add_argument(
        "--batch-bytes",
        type=int,
        help="work off a backlog in batches of about this size",
    )
    stream_parser.add_argument(
        "--state-partitions",
        type=int,
        help="fixed by the first start; one per ten million keys",
    )
    add_command("superseded", _superseded)
    return parser
