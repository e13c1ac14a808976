"""Full builds that recompute each table from its stored upstream tables."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillworks.models import tables as t
from tillworks.operators.frames import project, union_by_name
from tillworks.plans.lineage import MODELS, Shop, with_upstream
from tillworks.sources.scratch import materialize, scratch_scope
from tillworks.sources.warehouse import Table, Warehouse

# The monetary column summed as each table's control total for reconciliation.
CONTROL_COLUMNS = {
    t.LINE_FACT: "line_item_value_after_discount",
    t.SALES: "line_item_value_after_discount",
    t.PURCHASE_FACT: "total_order_value",
    t.BASKETS: "total_order_value",
    t.PRODUCT_PERFORMANCE: "revenue",
    t.CUSTOMER_SUMMARY: "total_revenue",
    t.CUSTOMER_MONTHS: "revenue_this_month",
    t.CUSTOMER_HISTORY: "revenue_this_month",
}

TableStep = Callable[[Table], object]


def run_in_dependency_order(
    spark: SparkSession,
    tables: Sequence[Table],
    step: TableStep,
    after_write: TableStep | None = None,
) -> None:
    """Run ``step`` for each table after its upstream tables finish. Independent tables run concurrently.

    If a table fails, its downstream tables are skipped and the error is raised once the remaining tables finish.
    """

    def run_after(dependencies: list[Future], action: TableStep, table: Table) -> None:
        for future in dependencies:
            future.result()
        action(table)

    write_futures, after_write_futures = {}, []
    with ThreadPoolExecutor(max_workers=2 * len(MODELS)) as pool:
        for table in (table for table in MODELS if table in tables):
            upstream_futures = [
                write_futures[source]
                for source in with_upstream([table])
                if source in write_futures
            ]
            write_futures[table] = pool.submit(
                inheritable_thread_target(spark)(run_after),
                upstream_futures,
                step,
                table,
            )
            if after_write:
                task = inheritable_thread_target(spark)(run_after)
                after_write_futures.append(
                    pool.submit(task, [write_futures[table]], after_write, table)
                )
    for future in [*write_futures.values(), *after_write_futures]:
        future.result()


def rebuild_table(shop: Shop, table: Table, run_id: str | None = None) -> None:
    """Recompute and overwrite a table, unless its current version was written by ``run_id``."""
    head = shop.warehouse.head(table)
    if run_id is None or head is None or head.run != run_id:
        with scratch_scope(shop.spark):
            shop.warehouse.replace(table, table.conform(shop.compute(table)), run_id)


def build_tables(
    shop: Shop,
    tables: Sequence[Table] = tuple(MODELS),
    run_id: str | None = None,
    after_write: TableStep | None = None,
) -> None:
    """Rebuild the given tables (all by default). For incremental tables, this is a full refresh.

    Each table is replaced atomically, so an interrupted build is safe to rerun. Rerunning with the same
    ``run_id`` skips the tables that were already written.
    """
    run_in_dependency_order(
        shop.spark,
        tables,
        lambda table: rebuild_table(shop, table, run_id),
        after_write,
    )


def materialize_tables(shop: Shop, *tables: Table) -> Shop:
    """Return a copy of ``shop`` with any unstored ``tables`` materialized to scratch space for repeated reads."""
    materialized = {}

    def materialize_table(table: Table) -> None:
        materialized[table] = materialize(
            table.conform(shop.using(materialized).compute(table))
        )

    run_in_dependency_order(
        shop.spark,
        [table for table in tables if not shop.warehouse.head(table)],
        materialize_table,
    )
    return shop.using(materialized)


def get_control_totals(
    warehouse: Warehouse, tables: Sequence[Table] = tuple(MODELS)
) -> DataFrame:
    """Return the row count and control total of each of the given stored tables."""
    return union_by_name(
        project(
            warehouse.read(table),
            table_name=f"'{table.name}'",
            layer=f"'{table.layer}'",
            row_count="count(*)",
            control_total=(
                f"double(sum({CONTROL_COLUMNS[table]}))"
                if table in CONTROL_COLUMNS
                else "double(NULL)"
            ),
        )
        for table in tables
    )
