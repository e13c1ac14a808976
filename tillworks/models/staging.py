"""The standardized layer: typed, deduplicated feeds.

Invalid data is not repaired or filtered here. Unparseable values become null, for the data quality checks to catch.
"""

from pyspark.sql import DataFrame

from tillworks.functions.documents import parse_json_envelope, unwrap_json_envelope
from tillworks.functions.numbers import COUNT_TYPE, money, percent, whole
from tillworks.functions.times import (
    to_local_date,
    parse_date,
    parse_timestamp,
    utc_micros,
)
from tillworks.operators.dedup import (
    ascending_sort_key,
    explode_and_sum,
    keep_latest,
    deduplicate_by_key,
    resolve_duplicates,
)
from tillworks.operators.frames import with_columns, project, quoted
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.feeds import (
    DELIVERY_COLUMN,
    ITEM_LOGS,
    PROMOS,
    PURCHASE_LOGS,
    Feed,
)
from tillworks.sources.warehouse import APPENDED

PURCHASE_AMOUNTS = ("service_fee", "courier_base_fee", "total_basket_value")

# Numbers are read as strings so that one malformed value doesn't null out the whole JSON document.
_BASKET_SCHEMA_TEMPLATE = "ARRAY<STRUCT<item_key: STRING, item_count: {}>>"
BASKET_SCHEMA = _BASKET_SCHEMA_TEMPLATE.format("STRING")
PAYLOAD_SCHEMA = (
    "STRUCT<brand_name: STRING, item_category: STRING, name: ARRAY<STRUCT<lang: STRING, value: STRING>>, "
    "price_attributes: ARRAY<STRUCT<product_base_price: STRING, vat_rate_in_percent: STRING, currency: STRING>>, "
    "time_item_created_in_source_utc: STRING, weight_in_grams: STRING, number_of_units: STRING>"
)

# Fast path: nearly all baskets have exactly this format, which a regex parses much faster than a JSON parser.
_KEY = r'"item_key": ?"([^"\\\x00-\x1F]*+)"'
_COUNT = r'"item_count": ?(0|[1-9]\d*+)'
_SIMPLE_ENTRY_PATTERN = rf"\{{(?:{_COUNT}, ?{_KEY}|{_KEY}, ?{_COUNT})\}}"
_SIMPLE_BASKET_PATTERN = (
    rf"\A\[{_SIMPLE_ENTRY_PATTERN}(?:, ?{_SIMPLE_ENTRY_PATTERN})*+\]\z"
)


def nest_extra_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Nest columns not declared in the feed schema in one struct, to avoid name collisions with model columns."""
    known_columns = [*feed.columns, *_column_if_present(df, DELIVERY_COLUMN)]
    extra_columns = [quoted(name) for name in df.columns if name not in known_columns]
    return (
        df.selectExpr(
            *known_columns, f"struct({', '.join(extra_columns)}) AS {APPENDED}"
        )
        if extra_columns
        else df
    )


def get_latest_purchases(purchase_logs: DataFrame) -> DataFrame:
    """Return the latest raw record for each purchase by ``landed_at``, breaking ties by the latest feed delivery."""
    df = nest_extra_columns(purchase_logs, PURCHASE_LOGS)
    order_by = (
        f"struct(landed_at, {DELIVERY_COLUMN})"
        if DELIVERY_COLUMN in df.columns
        else "landed_at"
    )
    return keep_latest(df, "purchase_key", order_by)


def cast_purchase_columns(
    raw_purchases: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the order timestamp, derive the local order date and round monetary amounts to the cent."""
    typed_purchases = with_columns(
        raw_purchases.withColumnRenamed(
            "delivery_distance_line_meters", "delivery_distance_meters"
        ),
        time_order_received_utc=parse_timestamp("time_order_received_utc"),
        **{column: money(column) for column in PURCHASE_AMOUNTS},
    )
    return with_columns(
        typed_purchases,
        order_date=to_local_date("time_order_received_utc", settings.time_zone),
    )


def parse_baskets(purchase_logs: DataFrame) -> DataFrame:
    """Replace the basket string with parsed ``entries``, which is null unless the string is a JSON array."""
    basket_column = "item_basket_description"
    keys_expr, counts_expr = (
        f"regexp_extract_all({basket_column}, r'{pattern}')"
        for pattern in (_KEY, _COUNT)
    )
    fast_path_expr = f"CAST(arrays_zip({keys_expr}, {counts_expr}) AS {BASKET_SCHEMA})"
    flagged_df = with_columns(
        purchase_logs, _is_plain=f"{basket_column} RLIKE r'{_SIMPLE_BASKET_PATTERN}'"
    )
    parsed_df = with_columns(
        flagged_df, entries=f"IF(_is_plain, NULL, {parse_json_envelope(basket_column)})"
    )
    entries_expr = f"IF(_is_plain, {fast_path_expr}, {unwrap_json_envelope('entries', basket_column, BASKET_SCHEMA)})"
    return with_columns(parsed_df, entries=entries_expr).drop(
        basket_column, "_is_plain"
    )


def explode_baskets(
    raw_purchases: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode deduplicated raw purchases into one line per purchase and item. Invalid baskets produce no lines.

    Counts are rounded to integers. The lines keep ``landed_at`` and any extra feed columns.
    """
    rounded_entries = f"CAST(try_cast(entries AS {_BASKET_SCHEMA_TEMPLATE.format(COUNT_TYPE)}) AS {_BASKET_SCHEMA_TEMPLATE.format('BIGINT')})"
    purchases = with_columns(
        cast_purchase_columns(parse_baskets(raw_purchases), settings),
        entries=rounded_entries,
    )
    return explode_and_sum(purchases, "entries", "item_key", "item_count")


def stage_purchases(
    purchase_logs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build ``stg_purchase_logs``: the basket lines of each purchase's latest record."""
    return explode_baskets(get_latest_purchases(purchase_logs), settings)


def parse_payloads(item_logs: DataFrame) -> DataFrame:
    """Parse the JSON payload into ``state`` and extract its first price, unrounded, as ``logged_price``."""
    envelope_df = with_columns(item_logs, state=parse_json_envelope("payload"))
    parsed_df = with_columns(
        envelope_df, state=unwrap_json_envelope("state", "payload", PAYLOAD_SCHEMA)
    )
    return with_columns(
        parsed_df,
        logged_price="try_cast(get(state.price_attributes, 0).product_base_price AS DECIMAL(38, 18))",
    )


def preferred_twins(item_logs: DataFrame) -> DataFrame:
    """Parse the item logs and deduplicate them by log ID.

    The source logs some changes twice, once with a missing or negative price. Prefer a positive price, then any
    non-null price, then the latest ``landed_at``; the remaining tie-breakers only make the result deterministic.
    Since one of them is the whole payload, non-duplicate rows bypass the shuffle when the log is large.
    """
    price_priority = (
        "CASE WHEN logged_price > 0 THEN 0 WHEN logged_price IS NOT NULL THEN 1 END"
    )
    df = nest_extra_columns(item_logs, ITEM_LOGS)
    columns = [
        "item_key",
        "time_log_created_utc",
        *_column_if_present(df, APPENDED),
        "state",
    ]
    delivery_desc = (f"-{column}" for column in _column_if_present(df, DELIVERY_COLUMN))
    tie_breakers = [
        "payload",
        "item_key",
        "time_log_created_utc",
        *delivery_desc,
        *_column_if_present(df, APPENDED),
    ]
    order_by = ascending_sort_key(
        price_priority, f"-{utc_micros('landed_at')}", *tie_breakers
    )
    return resolve_duplicates(
        df,
        "log_item_id",
        lambda candidates_df: deduplicate_by_key(
            parse_payloads(candidates_df), "log_item_id", order_by, columns=columns
        ),
        lambda unique_df: parse_payloads(unique_df).select("log_item_id", *columns),
    )


def flatten_payloads(parsed_logs: DataFrame) -> DataFrame:
    """Flatten parsed item payloads into typed columns. Uses the English name, falling back to the first listed."""
    price_struct = "get(state.price_attributes, 0)"
    flattened_df = project(
        parsed_logs,
        "log_item_id",
        "item_key",
        *_column_if_present(parsed_logs, APPENDED),
        time_log_created_utc=parse_timestamp("time_log_created_utc"),
        brand_name="state.brand_name",
        item_category="state.item_category",
        item_name_en=(
            "coalesce(get(state.name, int(array_position(state.name.lang, 'en')) - 1).value, get(state.name, 0).value)"
        ),
        product_price_incl_vat=money(f"{price_struct}.product_base_price"),
        vat_rate_percent=whole(f"{price_struct}.vat_rate_in_percent"),
        currency=f"{price_struct}.currency",
        weight_grams=whole("state.weight_in_grams"),
        number_of_units=whole("state.number_of_units"),
        time_item_created_source_utc=parse_timestamp(
            "state.time_item_created_in_source_utc"
        ),
    )
    return with_columns(
        flattened_df,
        product_price_excl_vat=money(
            percent("product_price_incl_vat", "100L + vat_rate_percent")
        ),
    )


def stage_items(item_logs: DataFrame) -> DataFrame:
    """Build ``stg_item_logs``: one typed row per logged item change."""
    return flatten_payloads(preferred_twins(item_logs))


def stage_promos(promos: DataFrame) -> DataFrame:
    """Build ``stg_promos``: every promotion row with parsed dates and an integer discount percentage."""
    return with_columns(
        nest_extra_columns(promos, PROMOS).withColumnRenamed(
            "discount_in_percentage", "discount_percentage"
        ),
        promo_start_date=parse_date("promo_start_date"),
        promo_end_date=parse_date("promo_end_date"),
        discount_percentage=whole("discount_percentage"),
    )


def _column_if_present(df: DataFrame, column: str) -> list[str]:
    return [column] if column in df.columns else []
