"""The landing layer: ingest delivered CSV files into typed tables, preserving the raw values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.frames import (
    with_columns,
    project,
    quoted,
    union_by_name,
    aggregate_by,
)
from tillworks.sources.csv_files import read_csv, read_header
from tillworks.sources.feeds import (
    DELIVERY_COLUMN,
    LANDING,
    MAIN_FEEDS,
    PROMOS,
    PURCHASE_LOGS,
    Feed,
)
from tillworks.sources.scratch import materialize, create_scratch_folder
from tillworks.sources.warehouse import (
    RESERVED_COLUMNS,
    Table,
    Warehouse,
    resolve_column_conflicts,
)

# The fields of a record in a purchase file, in order.
PURCHASE_FIELDS = """
    time_order_received_utc purchase_key customer_key delivery_distance_line_meters
    service_fee courier_base_fee total_basket_value item_basket_description
""".split()

LINE_ID = ("file_name", "line_no")
LOADED_PURCHASES = Table(
    "purchase_files", LANDING, [*LINE_ID, *PURCHASE_FIELDS], key=LINE_ID
)
QUARANTINE = Table(
    "purchase_files_quarantine", LANDING, [*LINE_ID, "line_text", "reason"], key=LINE_ID
)

# Valid formats for each numeric type. Spark's casts alone would accept surrounding whitespace, 'NaN' or '7f'.
_NUMERIC_PATTERNS = {
    "INT": r"\A[+-]?\d+\z",
    "DOUBLE": r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z",
}

_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'


def read_delivery(spark: SparkSession, delivery_dir: str, feed: Feed) -> DataFrame:
    """Read the CSV file or directory ``<delivery_dir>/<feed>.csv``, matching columns by header name.

    All declared columns are required. Extra columns are appended as strings, with lowercase names.
    """
    path = f"{delivery_dir}/{feed.name}.csv"
    header = read_header(spark, path) or feed.columns
    if missing_cols := [column for column in feed.columns if column not in header]:
        raise ValueError(
            f"{path}: the header does not conform to the feed; it lacks {', '.join(missing_cols)}"
        )
    df = read_csv(
        spark,
        path,
        ", ".join(
            f"{quoted(name)} {feed.types.get(name, 'STRING')}" for name in header
        ),
    )
    extra_cols = [name for name in header if name not in feed.columns]
    resolved_names = resolve_column_conflicts(
        extra_cols, [*RESERVED_COLUMNS, DELIVERY_COLUMN]
    )
    return df.selectExpr(*feed.columns, *map(quoted, extra_cols)).toDF(
        *feed.columns, *resolved_names
    )


def land_feeds(
    warehouse: Warehouse, delivery_dir: str, feeds: Sequence[Feed] = MAIN_FEEDS
) -> None:
    """Overwrite each feed's landing table with a delivered full snapshot."""
    for feed in feeds:
        warehouse.replace(feed, read_delivery(warehouse.spark, delivery_dir, feed))


def land_delivery(
    warehouse: Warehouse,
    delivery_dir: str,
    delivery_number: int,
    feeds: Sequence[Feed] = MAIN_FEEDS,
) -> None:
    """Load an incremental delivery into the landing tables, including any new columns.

    The two logs are appended; promotions always arrive as a full snapshot and are overwritten. Deliveries are
    numbered in ascending order, and reloading one is a no-op.
    """
    for feed in feeds:
        head = warehouse.head(feed)
        if not (head and head.has_seen("delivery", delivery_number)):
            df = with_columns(
                read_delivery(warehouse.spark, delivery_dir, feed),
                **{DELIVERY_COLUMN: f"{delivery_number}L"},
            )
            write = warehouse.replace if feed is PROMOS else warehouse.append
            write(feed, df, f"delivery {delivery_number}")


def profile_landing_tables(
    warehouse: Warehouse, feeds: Sequence[Feed] = MAIN_FEEDS
) -> DataFrame:
    """Return row, null, distinct and character counts per landing column, for reconciliation with the source."""
    return profile_columns(warehouse, {feed: feed for feed in feeds}).drop(
        "layer", "is_new"
    )


def profile_columns(
    warehouse: Warehouse, feeds_by_table: Mapping[Table, Feed]
) -> DataFrame:
    """Profile the columns of the given tables, labeled by feed and layer. Undeclared columns are flagged ``is_new``."""
    column_metadata, unpivoted_dfs = [], []
    for table, feed in feeds_by_table.items():
        df = warehouse.read(table).drop(*RESERVED_COLUMNS, DELIVERY_COLUMN)
        unpivoted_dfs.append(
            df.selectExpr(_unpivot_expr(df, first_number=len(column_metadata)))
        )
        for name, data_type in df.dtypes:
            is_new = name not in table.columns
            column_metadata.append(
                (
                    len(column_metadata),
                    feed.name,
                    table.layer,
                    name,
                    is_new,
                    data_type == "string",
                )
            )
    stats_df = aggregate_by(
        aggregate_by(
            union_by_name(unpivoted_dfs), ["number", "value"], copies="count(*)"
        ),
        ["number"],
        row_count="sum(copies)",
        null_count="sum(IF(value IS NULL, copies, 0))",
        distinct_count="count(value)",
        total_chars="sum(copies * char_length(value))",
    )
    metadata_df = warehouse.spark.createDataFrame(
        column_metadata,
        "number INT, feed STRING, layer STRING, column_name STRING, is_new BOOLEAN, is_text BOOLEAN",
    )
    return project(
        metadata_df.join(stats_df, "number", "left"),
        *"feed layer column_name is_new".split(),
        **{
            metric: f"coalesce({metric}, 0)"
            for metric in ("row_count", "null_count", "distinct_count")
        },
        total_chars="IF(is_text, coalesce(total_chars, 0), NULL)",
    )


def classify_purchase_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered purchase file lines into typed records, with a rejection ``reason`` for invalid ones.

    Each line is parsed independently, so an unclosed quote can't corrupt subsequent records and large files can
    be processed in parallel.
    """
    fields_expr = (
        rf"regexp_extract_all(line_text || ',', r'\G({_QUOTED_FIELD_PATTERN}|[^,]*+),')"
    )
    unquote_expr = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    values_expr = rf"transform({fields_expr}, field -> IF(field RLIKE r'\A{_QUOTED_FIELD_PATTERN}\z', {unquote_expr}, field))"
    records = with_columns(lines.filter("line_no != 1"), record=values_expr)
    raw_exprs = {
        field: f"nullif(get(record, {index}), '')"
        for index, field in enumerate(PURCHASE_FIELDS)
    }
    typed_records = with_columns(
        records,
        **{
            field: _safe_cast_expr(expr, PURCHASE_LOGS.types[field])
            for field, expr in raw_exprs.items()
        },
    )

    has_unclosed_quote = """regexp_count(line_text, '"') % 2 = 1"""
    has_invalid_number = " OR ".join(
        f"({expr} IS NOT NULL AND {field} IS NULL)" for field, expr in raw_exprs.items()
    )
    reason_expr = f"""CASE
        WHEN {has_unclosed_quote} OR size(record) != {len(PURCHASE_FIELDS)} THEN 'bad_shape'
        WHEN {has_invalid_number} THEN 'bad_number'
        WHEN purchase_key IS NULL THEN 'missing_key' END"""
    return with_columns(typed_records, reason=reason_expr).drop("record")


def land_purchase_files(warehouse: Warehouse, lines: DataFrame) -> None:
    """Upsert valid records into the landing table and quarantine invalid lines. Reloading a file is idempotent."""
    with create_scratch_folder(warehouse.spark) as scratch:
        classified = materialize(classify_purchase_lines(lines), scratch)
        warehouse.upsert(
            LOADED_PURCHASES,
            LOADED_PURCHASES.conform(classified.filter("reason IS NULL")),
        )
        warehouse.upsert(
            QUARANTINE, QUARANTINE.conform(classified.filter("reason IS NOT NULL"))
        )


def purchase_file_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the load status of every delivered line: 'loaded' with its fields, or its quarantine reason."""
    loaded = project(
        warehouse.read(LOADED_PURCHASES),
        *LINE_ID,
        "'loaded' AS status",
        *PURCHASE_FIELDS,
    )
    return union_by_name(
        [loaded, project(warehouse.read(QUARANTINE), *LINE_ID, status="reason")]
    )


def _unpivot_expr(df: DataFrame, first_number: int) -> str:
    """Build SQL that unpivots a row into (column number, string value) rows. Adding zero normalizes -0.0 to 0.0."""
    struct_exprs = (
        f"struct({index} AS number, string({quoted(name)}{' + 0' if data_type == 'double' else ''}) AS value)"
        for index, (name, data_type) in enumerate(df.dtypes, first_number)
    )
    return f"inline(array({', '.join(struct_exprs)}))"


def _safe_cast_expr(expr: str, data_type: str) -> str:
    if data_type not in _NUMERIC_PATTERNS:
        return expr
    is_finite = f"abs(try_cast({expr} AS DOUBLE)) < double('Infinity')"
    return f"IF({expr} RLIKE r'{_NUMERIC_PATTERNS[data_type]}' AND {is_finite}, try_cast({expr} AS {data_type}), NULL)"
