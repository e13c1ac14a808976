"""The table dependency graph, and resolution of tables to DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.models import customers, dimensions, facts, products, sales, staging
from tillworks.models import tables as t
from tillworks.operators.joins import fits_broadcast
from tillworks.session import apply_tuning_defaults
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.feeds import (
    ITEM_LOGS,
    LANDING,
    PROMOS,
    PURCHASE_LOGS,
    Feed,
    read_feed,
)
from tillworks.sources.scratch import materialize
from tillworks.sources.sizes import tune_shuffle_partitions
from tillworks.sources.warehouse import AUDIT_COLUMNS, Table, Warehouse


@dataclass(frozen=True)
class Model:
    """Defines a table's inputs and the transformation that computes it.

    ``compute`` receives the DataFrames for ``inputs`` as positional arguments, and the :class:`Shop` attributes
    named in ``context`` as keyword arguments. ``rescans`` lists the columns of the first input that it
    reads more than once.
    """

    inputs: Sequence[Table]
    compute: Callable[..., DataFrame]
    context: Sequence[str] = ()
    rescans: Sequence[str] = ()


# In topological order: upstream tables come first.
MODELS = {
    t.STAGED_ITEMS: Model([ITEM_LOGS], staging.stage_items),
    t.STAGED_PROMOS: Model([PROMOS], staging.stage_promos),
    t.STAGED_LINES: Model([PURCHASE_LOGS], staging.stage_purchases, ["settings"]),
    t.ITEMS: Model([t.STAGED_ITEMS], dimensions.item_history),
    t.PROMOTIONS: Model([t.STAGED_PROMOS], dimensions.promotions),
    t.CUSTOMERS: Model([t.STAGED_LINES], dimensions.customers, ["settings"]),
    t.DATES: Model([], dimensions.calendar, ["spark", "settings"]),
    t.LINE_FACT: Model(
        [t.STAGED_LINES, t.ITEMS, t.PROMOTIONS], facts.line_items, ["settings"]
    ),
    t.PURCHASE_FACT: Model([t.LINE_FACT], facts.purchases),
    t.SALES: Model(
        [t.LINE_FACT, t.ITEMS, t.CUSTOMERS, t.DATES],
        sales.sales_summary,
        ["has_few_customers"],
    ),
    t.BASKETS: Model([t.SALES, t.DATES], sales.product_baskets),
    t.PRODUCT_PERFORMANCE: Model(
        [t.SALES], products.product_performance, rescans=products.SALES_COLUMNS
    ),
    t.CUSTOMER_SUMMARY: Model(
        [t.PURCHASE_FACT, t.CUSTOMERS], customers.customer_summary, ["settings"]
    ),
    t.CUSTOMER_MONTHS: Model(
        [t.PURCHASE_FACT, t.CUSTOMERS, t.DATES], customers.monthly_metrics
    ),
    t.CUSTOMER_HISTORY: Model(
        [t.CUSTOMER_MONTHS], customers.monthly_summary, ["settings"]
    ),
}


def with_upstream(tables: Iterable[Table]) -> list[Table]:
    """Return the tables and all their upstream dependencies in topological order, excluding raw feeds."""
    selected = set(tables)
    for table, model in reversed(MODELS.items()):
        if table in selected:
            selected.update(model.inputs)
    return [table for table in MODELS if table in selected]


def with_downstream(tables: Iterable[Table]) -> list[Table]:
    """Return the tables and all their downstream dependents in topological order."""
    selected = set(tables)
    for table, model in MODELS.items():
        if selected.intersection(model.inputs):
            selected.add(table)
    return [table for table in MODELS if table in selected]


def select(*selectors: str) -> list[Table]:
    """Select tables by name or layer, in topological order. With no selectors, return all tables.

    ``name+`` also selects downstream tables, and ``+name`` also selects upstream tables.
    """
    selected = set()
    for selector in selectors:
        matches = [
            table
            for table in MODELS
            if selector.strip("+") in (table.name, table.layer)
        ]
        if not matches:
            raise ValueError(f"{selector!r} names no table or layer")
        selected.update(matches)
        selected.update(with_upstream(matches) if selector.startswith("+") else ())
        selected.update(with_downstream(matches) if selector.endswith("+") else ())
    return [table for table in MODELS if table in selected or not selectors]


@dataclass(frozen=True)
class Shop:
    """Resolves one shop's tables to DataFrames.

    ``shop[table]`` returns the override in ``given``, falling back to the stored table and then to a plan that
    computes it. The same job can therefore run against a built warehouse, where it only scans a mart, or against
    raw feeds, where Spark optimizes the full lineage as one query and prunes whatever the job doesn't use.

    With ``keeps_new_columns``, a directly requested raw feed also includes columns outside its declared schema.
    """

    spark: SparkSession
    data_dir: str | None
    warehouse: Warehouse
    settings: Settings = DEFAULTS
    given: Mapping[Table, DataFrame] = field(default_factory=dict)
    keeps_new_columns: bool = False

    @classmethod
    def reading(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> "Shop":
        """Create a shop that reads from ``data_dir``, which contains either a warehouse or raw feeds."""
        warehouse = Warehouse(spark, data_dir)
        return cls(
            apply_tuning_defaults(spark),
            None if warehouse.root.exists(LANDING) else data_dir,
            warehouse,
            settings,
        )

    @classmethod
    def writing(
        cls,
        spark: SparkSession,
        data_dir: str | None,
        warehouse_dir: str | None = None,
        settings: Settings = DEFAULTS,
    ) -> "Shop":
        """Create a shop that loads a warehouse from raw feeds, or from its landing tables if ``data_dir`` is None."""
        return cls(
            apply_tuning_defaults(spark),
            data_dir,
            Warehouse(spark, warehouse_dir),
            settings,
            keeps_new_columns=True,
        )

    def using(self, overrides: Mapping[Table, DataFrame]) -> "Shop":
        """Return a copy of this shop with the given DataFrames overriding their tables."""
        return replace(self, given={**self.given, **overrides})

    def holds(self, table: Table) -> bool:
        """Check whether a table is overridden or stored, so it can be read without running its model."""
        return table in self.given or bool(self.warehouse.head(table))

    @property
    def has_few_customers(self) -> bool:
        """Whether the customer dimension is overridden or stored, and its measured size fits the broadcast limit."""
        return self.holds(t.CUSTOMERS) and fits_broadcast(self[t.CUSTOMERS])

    def __getitem__(self, table: Table) -> DataFrame:
        return self.read(table)[0]

    def read(self, *tables: Table) -> list[DataFrame]:
        """Return a DataFrame for each table, reusing the plans of shared upstream tables."""
        resolved = dict(self.given)

        def resolve(table: Table) -> DataFrame:
            if table not in resolved:
                if isinstance(table, Feed) and self.data_dir:
                    keep_new_columns = self.keeps_new_columns and table in tables
                    resolved[table] = read_feed(
                        self.spark, self.data_dir, table, keep_new_columns
                    )
                elif table in MODELS and not self.warehouse.head(table):
                    resolved[table] = self.compute(
                        table, [resolve(source) for source in MODELS[table].inputs]
                    )
                else:
                    resolved[table] = self.warehouse.read(table).drop(*AUDIT_COLUMNS)
                if table is PURCHASE_LOGS:
                    tune_shuffle_partitions(resolved[table])
            return resolved[table]

        return [resolve(table) for table in tables]

    def recent(
        self, table: Table, start_date: date, end_date: date = date.max
    ) -> DataFrame:
        """Read an inclusive date range, pruning partitions of stored tables. May also return rows outside the range."""
        if table in self.given or not table.dated_by or not self.warehouse.head(table):
            return self[table]
        return self.warehouse.read_between(table, start_date, end_date).drop(
            *AUDIT_COLUMNS
        )

    def compute(
        self, table: Table, inputs: Sequence[DataFrame] | None = None, **options
    ) -> DataFrame:
        """Apply a table's model to its inputs, whether or not the table itself is stored."""
        model = MODELS[table]
        inputs = self.read(*model.inputs) if inputs is None else list(inputs)
        if model.rescans:
            inputs[0] = self.for_rescans(
                model.inputs[0], inputs[0].selectExpr(*model.rescans)
            )
        return model.compute(
            *inputs, **{name: getattr(self, name) for name in model.context}, **options
        )

    def for_rescans(self, table: Table, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to scratch space for repeated reads, unless its source table is overridden or stored."""
        return df if self.holds(table) else materialize(df)
